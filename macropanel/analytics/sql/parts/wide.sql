wide AS (
    SELECT country_code, year,
           max(value) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp,
           max(value) FILTER (indicator_code = 'NY.GDP.PCAP.CD') AS gdp_per_head,
           max(value) FILTER (indicator_code = 'NY.GDP.MKTP.KD.ZG') AS growth,
           max(value) FILTER (indicator_code = 'SP.POP.TOTL') AS population,
           max(value) FILTER (indicator_code = 'FP.CPI.TOTL.ZG') AS inflation,
           max(value) FILTER (indicator_code = 'SL.UEM.TOTL.ZS') AS unemployment,
           max(value) FILTER (indicator_code = 'NE.EXP.GNFS.ZS') AS exports_pct,
           max(value) FILTER (indicator_code = 'NE.IMP.GNFS.ZS') AS imports_pct
    FROM stored_panel
    WHERE indicator_code IN ('NY.GDP.MKTP.CD', 'NY.GDP.PCAP.CD', 'NY.GDP.MKTP.KD.ZG', 'SP.POP.TOTL',
                             'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS', 'NE.EXP.GNFS.ZS', 'NE.IMP.GNFS.ZS')
    GROUP BY country_code, year
)
