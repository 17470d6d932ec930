"""Churn model training, validation, explanation and scoring."""
