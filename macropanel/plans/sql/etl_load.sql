WITH {{records}},
arrivals AS (
    SELECT * FROM extracted
    QUALIFY row_number() OVER (PARTITION BY run_at, country_code, indicator_code, year ORDER BY response_id, pos) = 1
),
cleaned AS (SELECT * REPLACE ({{cents}} AS value) FROM arrivals WHERE NOT isnan(value)),
loadable AS (
    SELECT *, fetched_at AS extracted_at, TRY_CAST(value::VARCHAR AS DECIMAL(20, 2)) AS stored
    FROM cleaned
    QUALIFY bool_and({{is_valid}} AND {{fits}}) OVER (PARTITION BY run_at)
),
{{merged_main}}
SELECT * FROM merged_main
