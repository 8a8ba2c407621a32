"""Batch jobs and reports, composed from operators, sources and sinks."""
