"""Tokenize texts and pack the token ids into training sequences."""
