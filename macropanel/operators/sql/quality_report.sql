WITH {{cleaned}},
counts AS (
    SELECT runs.run_at,
           count(seq) AS checked_rows,
           count(seq) FILTER (country_code IS NULL) AS null_country,
           count(seq) FILTER (year IS NULL) AS null_year,
           count(seq) FILTER (year < 2000) AS early_year,
           CAST(any_value(runs.present) = 0 AS BIGINT) AS empty_run
    FROM (SELECT run_at, count(value) AS present FROM observations GROUP BY run_at) AS runs
    LEFT JOIN cleaned USING (run_at)
    GROUP BY runs.run_at
)
SELECT run_at,
       unnest(['null_country', 'null_year', 'early_year', 'empty_run']) AS rule,
       checked_rows,
       unnest([null_country, null_year, early_year, empty_run]) AS violations,
       null_country + null_year + early_year + empty_run = 0 AS run_passed
FROM counts
