WITH {{cleaned}}
SELECT run_at, count(seq) - count(country_code) AS null_country, count(seq) - count(year) AS null_year
FROM (SELECT DISTINCT run_at FROM observations) LEFT JOIN cleaned USING (run_at)
GROUP BY run_at
