"""Data quality checks for the completeness and plausibility of stored data."""
