WITH {{winners}}
SELECT country_code, indicator_code, year, value, lag(year) OVER series AS base_year,
       (value::DOUBLE / lag(value) OVER series - 1) * 100 AS yoy_change
FROM winners
WINDOW series AS (PARTITION BY country_code, indicator_code ORDER BY year)
QUALIFY lag(value) OVER series <> 0
