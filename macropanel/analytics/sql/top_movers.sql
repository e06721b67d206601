WITH {{stored_changes}}
SELECT indicator_code, year,
       (row_number() OVER (PARTITION BY indicator_code, year ORDER BY round(abs(yoy_change), 6) DESC, country_code))
       ::INTEGER AS place,
       country_code, yoy_change
FROM stored_changes
WHERE yoy_change IS NOT NULL
QUALIFY place <= 3
