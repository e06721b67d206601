WITH ranks AS (
    SELECT country_code, indicator_code, year, value,
           (rank() OVER (PARTITION BY indicator_code, year ORDER BY value DESC))::INTEGER AS value_rank,
           (count(*) OVER (PARTITION BY indicator_code, year))::INTEGER AS peer_count
    FROM stored_panel WHERE value IS NOT NULL
)
SELECT ranks.*, earlier.value_rank - ranks.value_rank AS places_gained
FROM ranks LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM ranks) AS earlier USING (country_code, indicator_code, year)
