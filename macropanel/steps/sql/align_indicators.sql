SELECT country_code, year,
       max(country_name) FILTER (indicator_code = 'NE.EXP.GNFS.ZS') AS country_name,
       max(value) FILTER (indicator_code = 'NE.EXP.GNFS.ZS') AS exports_pct_gdp,
       max(value) FILTER (indicator_code = 'NE.IMP.GNFS.ZS') AS imports_pct_gdp
FROM stored_panel
WHERE indicator_code IN ('NE.EXP.GNFS.ZS', 'NE.IMP.GNFS.ZS')
GROUP BY country_code, year
HAVING count(*) = 2
