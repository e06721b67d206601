SELECT DISTINCT seq, country_code, continent FROM observations LEFT JOIN continent_map USING (country_code)
