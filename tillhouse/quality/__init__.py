"""Data quality checks for rejected rows, issues that remain after cleaning and mart reconciliation."""
