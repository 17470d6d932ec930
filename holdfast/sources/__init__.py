"""Table schemas, and readers and writers for Parquet, CSV and report files."""
