WITH lines AS (
    SELECT country_code, indicator_code, count(*)::INTEGER AS points, regr_slope(value, year) AS slope,
           avg(value) AS mean_value, avg(year) AS mean_year, unnest(generate_series(max(year) + 1, max(year) + 3)) AS ahead
    FROM stored_panel WHERE value IS NOT NULL GROUP BY country_code, indicator_code HAVING count(*) >= 5
)
SELECT country_code, indicator_code, ahead::INTEGER AS year, points, slope,
       mean_value + slope * (ahead - mean_year) AS forecast
FROM lines
