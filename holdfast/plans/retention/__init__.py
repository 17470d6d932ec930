"""Subscription retention: paid periods, recurring revenue, funnels and survival analysis."""
