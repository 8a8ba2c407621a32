"""Sinks for files, catalog tables and database tables."""
