WITH {{records}},
answers AS (
    SELECT run_at, country_code, indicator_code, year, count(value_text) = 0 AS blank FROM records GROUP BY ALL
),
blanks AS (
    SELECT * FROM answers
    QUALIFY bool_and(blank) OVER (PARTITION BY country_code, indicator_code, year ORDER BY run_at DESC)
)
SELECT country_code, indicator_code, year, value AS stored_value,
       count(*)::INTEGER AS blank_runs, min(run_at) AS blank_since
FROM stored_panel JOIN blanks USING (country_code, indicator_code, year)
WHERE value IS NOT NULL
GROUP BY ALL
