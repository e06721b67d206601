"""Data quality checks for requests, extracts and the stored panel."""
