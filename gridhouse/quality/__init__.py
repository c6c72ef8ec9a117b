"""Data quality audits for raw data before it is loaded."""
