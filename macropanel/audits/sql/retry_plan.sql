WITH {{responses}},
announced AS (SELECT run_at, country_code, indicator_code, greatest(max(pages), 1) AS expected_pages FROM responses GROUP BY ALL),
expected AS (SELECT *, unnest(generate_series(1, expected_pages))::INTEGER AS page FROM announced)
SELECT run_at, country_code, indicator_code, page, expected_pages,
       count(response_id) AS attempts, max(fetched_at) AS last_attempt_at
FROM expected LEFT JOIN responses USING (run_at, country_code, indicator_code, page)
GROUP BY ALL
HAVING count(response_id) = count(failure)
