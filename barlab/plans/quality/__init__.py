"""Data quality checks on the stored history."""
