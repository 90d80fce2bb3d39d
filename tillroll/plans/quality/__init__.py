"""Data quality checks for the raw feeds and stored tables."""
