WITH arriving AS (
    SELECT DISTINCT seq, run_at, country_code, indicator_code, year,
           TRY_CAST(({{cents}})::VARCHAR AS DECIMAL(20, 2)) AS new_value
    FROM observations WHERE abs(value) < 1e18
)
SELECT seq, run_at, country_code, indicator_code, year, value AS stored_value, new_value
FROM arriving JOIN stored_panel USING (country_code, indicator_code, year)
WHERE 20 * abs(new_value - value) > abs(value)
