WITH {{winners}},
merged AS (
    SELECT country_code, indicator_code, year, coalesce(winners.value, stored_panel.value) AS value
    FROM stored_panel FULL JOIN winners USING (country_code, indicator_code, year)
)
SELECT country_code, {{headline_figures}} AS latest_growth
FROM merged
GROUP BY country_code
