"""Data ingestion and export: CSV loads and exports, appends, upserts and merges."""
