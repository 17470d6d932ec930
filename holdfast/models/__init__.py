"""Model training and scoring. Rows stay on the executors; only parameters reach the driver."""
