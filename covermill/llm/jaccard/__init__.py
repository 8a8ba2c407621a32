"""Exact similarity join on word shingles using the Jaccard distance metric."""
