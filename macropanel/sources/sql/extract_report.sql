WITH {{records}},
requests AS (
    SELECT run_at, count(*) AS responses, count(failure) AS failed,
           count(DISTINCT (country_code, indicator_code)) AS series,
           count(DISTINCT (country_code, indicator_code)) FILTER (failure IS NULL) AS answered_series,
           sum(elapsed_ms)::BIGINT AS total_ms
    FROM responses GROUP BY run_at
),
contents AS (
    SELECT run_at, count(pos) AS records, count(value_text) AS extracted, count(fault) AS garbled
    FROM requests LEFT JOIN records USING (run_at) GROUP BY run_at
)
SELECT run_at, CASE WHEN extracted = 0 THEN 'empty' WHEN garbled > 0 THEN 'garbled' ELSE 'ok' END AS status,
       responses, failed, series, series - answered_series AS lost_series, records, extracted, garbled, total_ms
FROM requests JOIN contents USING (run_at)
