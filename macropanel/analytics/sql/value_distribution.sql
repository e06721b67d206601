SELECT indicator_code, year, count(*)::INTEGER AS country_count, min(value) AS min_value,
       quantile_cont(value::DOUBLE, 0.25) AS p25, quantile_cont(value::DOUBLE, 0.5) AS p50,
       quantile_cont(value::DOUBLE, 0.75) AS p75, max(value) AS max_value
FROM stored_panel
WHERE value IS NOT NULL
GROUP BY indicator_code, year
