WITH arrivals AS (
    SELECT *, coalesce(seq > (SELECT min(seq) FROM observations AS newer WHERE newer.run_at > own.run_at), false) AS late
    FROM observations AS own
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, country_code, indicator_code, year ORDER BY seq) = 1
),
cleaned AS (SELECT * REPLACE ({{cents}} AS value) FROM arrivals WHERE NOT isnan(value)),
accepted AS (
    SELECT *, TRY_CAST(value::VARCHAR AS DECIMAL(20, 2)) AS stored
    FROM cleaned
    QUALIFY bool_and({{is_valid}} AND {{fits}}) OVER (PARTITION BY run_at ORDER BY late)
),
-- A late row neither names nor revises a key that a newer run has delivered on time.
loadable AS (
    SELECT * FROM accepted
    QUALIFY NOT late OR bool_and(late) OVER (PARTITION BY country_code, indicator_code, year ORDER BY run_at DESC)
),
{{merged_main}}
SELECT * FROM merged_main
