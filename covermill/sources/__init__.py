"""Batch and streaming readers for raw input files and stored tables."""
