SELECT DISTINCT seq, run_at, country_code, indicator_code, year, value
FROM observations
WHERE country_code IN (SELECT country_code FROM countries)
  AND indicator_code IN (SELECT indicator_code FROM indicators)
  AND year BETWEEN 2010 AND 2023
