WITH gdp AS (SELECT country_code, year, value FROM stored_panel WHERE indicator_code = 'NY.GDP.MKTP.CD')
SELECT year, one.value AS gdp_ind, other.value AS gdp_chn
FROM (FROM gdp WHERE country_code = 'IND') AS one
FULL JOIN (FROM gdp WHERE country_code = 'CHN') AS other USING (year)
ORDER BY year DESC
