WITH {{responses}}
SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS responses, count(failure) AS failed,
       avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms, count(failure) / count(*) > 0.5 AS outage
FROM responses
GROUP BY window_start
