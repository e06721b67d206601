winners AS (
    SELECT run_at, country_code, indicator_code, year, TRY_CAST(({{cents}})::VARCHAR AS DECIMAL(20, 2)) AS value
    FROM (SELECT * FROM observations WHERE {{is_valid}} AND {{fits}})
    QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY run_at DESC, seq) = 1
)
