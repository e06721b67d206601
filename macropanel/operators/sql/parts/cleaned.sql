arrivals AS (
    SELECT * FROM observations
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, country_code, indicator_code, year ORDER BY seq) = 1
),
cleaned AS (SELECT * REPLACE ({{cents}} AS value) FROM arrivals WHERE NOT isnan(value)),
valid AS (SELECT * FROM cleaned QUALIFY bool_and({{is_valid}}) OVER (PARTITION BY run_at)),
fitting AS (SELECT * FROM valid QUALIFY bool_and({{fits}}) OVER (PARTITION BY run_at)),
loadable AS (SELECT *, TRY_CAST(value::VARCHAR AS DECIMAL(20, 2)) AS stored FROM fitting)
