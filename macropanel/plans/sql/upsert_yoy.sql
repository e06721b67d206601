WITH {{cleaned}},
{{run_changes}}
SELECT country_code, indicator_code, year, stored AS value,
       if(abs(change) < 0.001, 0, TRY_CAST(change::VARCHAR AS DECIMAL(10, 2)))::DECIMAL(10, 2) AS yoy_change
FROM derivable
WHERE change IS NOT NULL
QUALIFY run_at = max(run_at) OVER (PARTITION BY country_code, indicator_code, year)
