WITH {{records}}
SELECT DISTINCT 'flat' AS source, seq AS source_id, 0 AS pos, run_at, country_code, indicator_code, year, value
FROM observations WHERE value IS NOT NULL
UNION ALL
SELECT 'api', response_id, pos, run_at, country_code, indicator_code, year, value FROM typed
