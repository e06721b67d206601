WITH observations AS (SELECT * FROM country_reloads),
{{cleaned}},
{{run_changes}},
{{merged_main}},
heads AS (
    SELECT run_at, country_code, indicator_code, max(year) AS latest_year, arg_max(stored, year) AS latest_value
    FROM derivable GROUP BY ALL
    UNION ALL
    SELECT NULL, country_code, indicator_code, max(year), arg_max_null(value, year)
    FROM stored_panel GROUP BY country_code, indicator_code
),
news AS (
    SELECT * FROM heads
    QUALIFY (latest_year, latest_value) IS DISTINCT FROM
            lag((latest_year, latest_value)) OVER (PARTITION BY country_code, indicator_code ORDER BY run_at NULLS FIRST)
),
latest AS (
    SELECT * EXCLUDE (run_at), run_at AS updated_at FROM news
    QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY run_at DESC NULLS LAST) = 1
),
totals AS (
    SELECT country_code, indicator_code, count(*) AS main_rows, sum(value) AS value_sum,
           max(extracted_at) AS last_extracted_at
    FROM merged_main GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN latest USING (country_code, indicator_code)
