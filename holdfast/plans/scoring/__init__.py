"""The fixed-weight scorecard and its evaluation metrics."""
