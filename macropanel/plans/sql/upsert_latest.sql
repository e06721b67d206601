WITH {{cleaned}},
{{run_changes}},
heads AS (
    SELECT run_at, country_code, indicator_code, max(year) AS latest_year, arg_max(stored, year) AS latest_value
    FROM derivable GROUP BY ALL
),
news AS (
    SELECT * FROM heads
    QUALIFY (latest_year, latest_value) IS DISTINCT FROM
            lag((latest_year, latest_value)) OVER (PARTITION BY country_code, indicator_code ORDER BY run_at)
)
SELECT country_code, indicator_code, latest_year, latest_value, run_at AS updated_at
FROM news
QUALIFY run_at = max(run_at) OVER (PARTITION BY country_code, indicator_code)
