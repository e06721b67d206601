SELECT country_code, indicator_code, max(year) AS latest_year,
       max(max(year)) OVER (PARTITION BY indicator_code) AS indicator_year,
       indicator_year - latest_year AS years_behind, max(extracted_at) AS last_extracted_at
FROM stored_panel
WHERE value IS NOT NULL
GROUP BY country_code, indicator_code
QUALIFY years_behind >= 2
