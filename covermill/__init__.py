"""PySpark data cleaning, enrichment, reporting and chat analysis for an insurance data lake."""
