SELECT row_number() OVER (ORDER BY countries.catalog_pos, indicators.catalog_pos) AS request_seq,
       country_code, country_name, indicator_code, indicator_name,
       '/country/' || country_code || '/indicator/' || indicator_code || '?format=json&date=2010:2023&per_page=500' AS path
FROM countries, indicators
