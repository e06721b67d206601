SELECT country_code, (avg(value) FILTER (indicator_code = 'NY.GDP.MKTP.KD.ZG'))::VARCHAR::DECIMAL(24, 6) AS mean_growth
FROM stored_panel
GROUP BY country_code
