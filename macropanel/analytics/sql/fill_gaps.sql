WITH known AS (SELECT country_code, indicator_code, year, value FROM stored_panel WHERE value IS NOT NULL),
years AS (
    SELECT country_code, indicator_code, unnest(generate_series(min(year), max(year)))::INTEGER AS year
    FROM known GROUP BY country_code, indicator_code
)
SELECT years.*, earlier.year = years.year AS observed, earlier.value AS carried,
       earlier.value::DOUBLE
       + (later.value - earlier.value)::DOUBLE * (years.year - earlier.year) / greatest(later.year - earlier.year, 1)
       AS interpolated
FROM years
ASOF JOIN known AS earlier
  ON earlier.country_code = years.country_code AND earlier.indicator_code = years.indicator_code
 AND years.year >= earlier.year
ASOF JOIN known AS later
  ON later.country_code = years.country_code AND later.indicator_code = years.indicator_code
 AND years.year <= later.year
