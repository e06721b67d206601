"""Reports on the stored panel, which has one row per country, indicator and year."""
