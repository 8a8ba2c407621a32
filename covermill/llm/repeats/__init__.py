"""Detect and remove repeated passages with a distributed sparse suffix array."""
