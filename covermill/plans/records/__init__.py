"""Maintenance, exports and reports for the stored history of insurance records."""
