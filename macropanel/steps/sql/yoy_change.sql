SELECT country_code, indicator_code, year, value, lag(year) OVER series AS base_year,
       CASE WHEN lag(value) OVER series = 0 THEN sign(value) * 'infinity'::DOUBLE
            ELSE (value::DOUBLE / lag(value) OVER series - 1) * 100 END AS yoy_change
FROM stored_panel
WHERE value IS NOT NULL
WINDOW series AS (PARTITION BY country_code, indicator_code ORDER BY year)
QUALIFY NOT isnan(yoy_change)
