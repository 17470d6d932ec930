"""Cleaned event logs and data quality reports on the raw data."""
