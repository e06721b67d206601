WITH labels AS (
    SELECT stored.*,
           coalesce(countries.country_name, stored.country_name) AS right_country,
           coalesce(indicators.indicator_name, stored.indicator_name) AS right_indicator,
           coalesce(continent_map.continent, stored.continent) AS right_continent,
           {{decade}} AS right_decade, {{period}} AS right_period
    FROM stored_panel AS stored
    LEFT JOIN countries USING (country_code)
    LEFT JOIN indicators USING (indicator_code)
    LEFT JOIN continent_map USING (country_code)
)
SELECT country_code, indicator_code, year, right_country AS country_name, right_indicator AS indicator_name,
       right_continent AS continent, right_decade AS decade, right_period AS period,
       (right_country IS DISTINCT FROM labels.country_name)::INTEGER
       + (right_indicator IS DISTINCT FROM labels.indicator_name)::INTEGER
       + (right_continent IS DISTINCT FROM labels.continent)::INTEGER
       + (right_decade IS DISTINCT FROM labels.decade)::INTEGER
       + (right_period IS DISTINCT FROM labels.period)::INTEGER AS changed_fields
FROM labels
WHERE changed_fields > 0
