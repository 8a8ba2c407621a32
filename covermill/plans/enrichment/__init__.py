"""Enrichment of records with state and customer data, and the downstream age reports."""
