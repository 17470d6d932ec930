"""Preprocessing steps from cohort to model input, each with an inspectable result."""
