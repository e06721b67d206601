SELECT *
FROM stored_panel
WHERE country_code IN ('IND', 'USA', 'CHN', 'GBR', 'JPN', 'DEU', 'BRA')
  AND indicator_code IN ('NY.GDP.MKTP.KD.ZG', 'FP.CPI.TOTL.ZG')
  AND year >= 2010
