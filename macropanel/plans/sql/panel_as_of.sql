WITH {{cleaned}},
writes AS (
    SELECT country_code, indicator_code, year, stored AS value, run_at AS source_run
    FROM loadable WHERE run_at <= TIMESTAMPTZ '2026-05-15 00:00:00+00'
    UNION ALL
    SELECT country_code, indicator_code, year, value, NULL FROM stored_panel
)
SELECT * FROM writes
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY source_run DESC NULLS LAST) = 1
