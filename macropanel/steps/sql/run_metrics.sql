WITH {{cleaned}},
runs AS (
    SELECT run_at, count(DISTINCT seq) FILTER (value IS NOT NULL) AS extracted,
           extracted - count(DISTINCT (country_code, indicator_code, year)) FILTER (value IS NOT NULL) AS duplicates
    FROM observations GROUP BY run_at
)
SELECT run_at, extracted, duplicates, count(seq) AS kept,
       CASE WHEN count(country_code) < kept THEN 'null_country'
            WHEN count(year) < kept THEN 'null_year'
            WHEN min(year) < 2000 THEN 'early_year' END AS broken_rule
FROM runs LEFT JOIN cleaned USING (run_at)
GROUP BY run_at, extracted, duplicates
