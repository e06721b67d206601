WITH {{cleaned}},
writes AS (
    SELECT country_code, indicator_code, year, stored AS value, run_at FROM loadable
    UNION ALL
    SELECT country_code, indicator_code, year, value, NULL FROM stored_panel
),
versions AS (
    SELECT * FROM writes
    QUALIFY [value] IS DISTINCT FROM
            lag([value]) OVER (PARTITION BY country_code, indicator_code, year ORDER BY run_at NULLS FIRST)
)
SELECT country_code, indicator_code, year, (row_number() OVER history)::INTEGER AS version, value,
       run_at AS valid_from, lead(run_at) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY country_code, indicator_code, year ORDER BY run_at NULLS FIRST)
