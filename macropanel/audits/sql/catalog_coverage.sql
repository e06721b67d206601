WITH cells AS (
    SELECT country_code, indicator_code, unnest(generate_series(2010, 2023))::INTEGER AS year FROM countries, indicators
)
SELECT country_code, indicator_code, count(value)::INTEGER AS years_present,
       min(year) FILTER (value IS NOT NULL) AS first_year, max(year) FILTER (value IS NOT NULL) AS last_year,
       coalesce(list(year ORDER BY year) FILTER (value IS NULL), []) AS missing_years
FROM cells LEFT JOIN stored_panel USING (country_code, indicator_code, year)
GROUP BY country_code, indicator_code
