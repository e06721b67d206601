SELECT DISTINCT seq, country_code, indicator_code, year, value FROM observations WHERE value IS NOT NULL
