"""Delivered insurance extracts: cleaning, audits, recovery and publishing."""
