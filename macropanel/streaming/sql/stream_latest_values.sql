WITH {{winners}}
SELECT country_code, indicator_code, year AS latest_year, value AS latest_value, run_at
FROM winners
QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code)
