WITH ends AS (
    SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year,
           arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
    FROM stored_panel WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT *, CASE WHEN first_value > 0 AND last_value > 0
               THEN (pow(last_value::DOUBLE / first_value, 1 / (last_year - first_year)) - 1) * 100 END AS cagr_pct
FROM ends
