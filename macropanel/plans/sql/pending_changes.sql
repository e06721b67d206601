WITH {{cleaned}},
newest AS (SELECT * FROM loadable QUALIFY run_at = max(run_at) OVER (PARTITION BY country_code, indicator_code, year))
SELECT country_code, indicator_code, year,
       CASE WHEN known.country_name IS NULL THEN 'insert' WHEN known.value IS NULL THEN 'fill' ELSE 'revise' END AS action,
       known.value AS old_value, stored AS new_value, run_at
FROM newest LEFT JOIN stored_panel AS known USING (country_code, indicator_code, year)
WHERE known.value IS DISTINCT FROM stored
