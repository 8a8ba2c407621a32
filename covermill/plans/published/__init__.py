"""SQL queries over tables published by earlier runs."""
