WITH stretches AS (
    SELECT *, year - row_number() OVER (PARTITION BY country_code, indicator_code, value ORDER BY year) AS stretch
    FROM stored_panel WHERE value <> 0
)
SELECT country_code, indicator_code, min(year) AS start_year, max(year) AS end_year, count(*)::INTEGER AS years, value
FROM stretches
GROUP BY country_code, indicator_code, value, stretch
HAVING count(*) >= 5
