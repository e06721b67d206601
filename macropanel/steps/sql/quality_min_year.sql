WITH {{cleaned}}
SELECT run_at, count(*) FILTER (year < 2000) AS early_year
FROM (SELECT DISTINCT run_at FROM observations) LEFT JOIN cleaned USING (run_at)
GROUP BY run_at
