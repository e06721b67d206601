SELECT country_code, nullif(period, 'nan') AS period, count(DISTINCT indicator_code)::INTEGER AS indicator_count,
       (avg(value) FILTER (indicator_code = 'NY.GDP.MKTP.KD.ZG'))::VARCHAR::DECIMAL(24, 6) AS avg_growth,
       (avg(value) FILTER (indicator_code = 'FP.CPI.TOTL.ZG'))::VARCHAR::DECIMAL(24, 6) AS avg_inflation,
       (avg(value) FILTER (indicator_code = 'SL.UEM.TOTL.ZS'))::VARCHAR::DECIMAL(24, 6) AS avg_unemployment
FROM stored_panel
GROUP BY 1, 2
