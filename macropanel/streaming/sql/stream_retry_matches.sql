WITH {{responses}}
SELECT lost.response_id AS failed_id, retry.response_id AS retry_id, country_code, indicator_code,
       (epoch_us(retry.fetched_at) - epoch_us(lost.fetched_at)) / 1e6 AS wait_seconds
FROM responses AS lost JOIN responses AS retry USING (run_at, country_code, indicator_code, page)
WHERE lost.failure IS NOT NULL AND retry.failure IS NULL AND wait_seconds > 0 AND wait_seconds <= 3600
