"""Recovered sales and merchant return on investment (ROI)."""
