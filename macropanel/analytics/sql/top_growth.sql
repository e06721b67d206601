WITH recent AS (FROM stored_panel WHERE year >= 2016 AND indicator_code = 'NY.GDP.MKTP.KD.ZG')
SELECT country_name, avg(value)::VARCHAR::DECIMAL(24, 6) AS avg_gdp_growth
FROM recent
GROUP BY ALL
ORDER BY avg_gdp_growth DESC NULLS LAST, country_name
LIMIT 3
