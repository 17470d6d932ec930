"""Data quality checks and descriptive statistics for the feature table."""
