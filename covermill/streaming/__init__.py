"""Structured Streaming jobs that tolerate restarts, retries and late data."""
