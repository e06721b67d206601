WITH releases AS (
    SELECT run_at, country_code, indicator_code, year, arg_min(value, seq) AS value
    FROM observations
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL AND isfinite(value)
    GROUP BY ALL
),
compared AS (
    SELECT indicator_code, arg_min(value, run_at) AS oldest, arg_max(value, run_at) AS newest
    FROM releases GROUP BY country_code, indicator_code, year HAVING count(*) > 1
)
SELECT indicator_code, count(*) AS keys_compared,
       count(*) FILTER (newest > oldest) AS revised_up, count(*) FILTER (newest < oldest) AS revised_down,
       avg(100 * abs(newest - oldest) / nullif(abs(oldest), 0)) AS mean_abs_revision_pct
FROM compared
GROUP BY indicator_code
