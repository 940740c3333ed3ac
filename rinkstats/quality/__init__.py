"""Read-only data quality checks for feeds and tables."""
