"""Tokenization, keyword analysis and models for the support chat archive."""
