WITH checked AS (SELECT DISTINCT * FROM observations WHERE NOT isnan(value)),
texts AS (
    SELECT seq, run_at,
           unnest(['country_code', 'country_name', 'indicator_code', 'indicator_name']) AS column_name,
           length(unnest([country_code, country_name, indicator_code, indicator_name])) AS found,
           unnest([3, 100, 50, 255]) AS allowed
    FROM checked
)
SELECT seq, column_name, run_at, if(found IS NULL, 'null', 'too_long') AS problem, found::INTEGER AS found_length
FROM texts WHERE found IS NULL OR found > allowed
UNION ALL
SELECT seq, 'year', run_at, 'null', NULL FROM checked WHERE year IS NULL
UNION ALL
SELECT seq, 'value', run_at, 'overflow', NULL FROM checked WHERE abs(value) >= 1e18
