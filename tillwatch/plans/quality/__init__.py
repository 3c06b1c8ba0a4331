"""Data quality checks for the input tables."""
