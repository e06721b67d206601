count(DISTINCT indicator_code)::INTEGER AS total_indicators,
arg_max_null(value, year) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS latest_gdp,
round(arg_max_null(value, year) FILTER (indicator_code = 'SP.POP.TOTL'))::BIGINT AS latest_population,
(arg_max_null(value, year) FILTER (indicator_code = 'NY.GDP.MKTP.KD.ZG'))
