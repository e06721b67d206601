WITH newest AS (FROM stored_panel QUALIFY year = max(year) OVER ())
SELECT country_code,
       max(country_name) FILTER (indicator_code = 'NE.EXP.GNFS.ZS') AS country_name,
       max(value) FILTER (indicator_code = 'NE.EXP.GNFS.ZS') AS exports_pct_gdp,
       max(value) FILTER (indicator_code = 'NE.IMP.GNFS.ZS') AS imports_pct_gdp,
       exports_pct_gdp - imports_pct_gdp AS trade_balance
FROM newest
WHERE indicator_code IN ('NE.EXP.GNFS.ZS', 'NE.IMP.GNFS.ZS')
GROUP BY country_code
HAVING count(*) = 2
ORDER BY trade_balance DESC NULLS LAST
