"""Data quality checks and raw data audits."""
