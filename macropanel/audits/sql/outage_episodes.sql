WITH {{responses}},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_at ORDER BY fetched_at, response_id) AS place FROM responses
),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_at ORDER BY place) AS episode
    FROM placed WHERE failure IS NOT NULL
)
SELECT arg_min(response_id, place) AS first_response_id, run_at, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, count(*) AS failures, count(DISTINCT country_code) AS countries
FROM failures
GROUP BY run_at, episode
HAVING count(*) >= 3
