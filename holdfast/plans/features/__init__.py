"""Building, refreshing and backfilling point-in-time features."""
