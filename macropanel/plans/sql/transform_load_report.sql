WITH {{cleaned}},
{{run_changes}},
{{merged_main}},
counts AS (
    SELECT run_at, extracted,
           (SELECT count(*) FROM arrivals WHERE run_at = runs.run_at) AS arrived,
           (SELECT count(*) FROM cleaned WHERE run_at = runs.run_at) AS kept,
           (SELECT count(*) FROM valid WHERE run_at = runs.run_at) AS passed,
           (SELECT count(*) FROM loadable WHERE run_at = runs.run_at) AS written,
           (SELECT count(*) FROM derivable WHERE run_at = runs.run_at) AS derived,
           (SELECT count(*) FROM inserted WHERE loaded_at = runs.run_at) AS fresh
    FROM (SELECT run_at, count(DISTINCT seq) FILTER (value IS NOT NULL) AS extracted
          FROM observations GROUP BY run_at) AS runs
)
SELECT run_at,
       CASE WHEN extracted = 0 THEN 'empty'
            WHEN passed < kept THEN 'invalid'
            WHEN written < kept THEN 'unstorable'
            WHEN derived < kept THEN 'facts_only'
            ELSE 'loaded' END AS status,
       extracted, extracted - arrived AS duplicates, kept, fresh AS inserted, written - fresh AS matched
FROM counts
