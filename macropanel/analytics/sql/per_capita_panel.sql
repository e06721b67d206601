SELECT facts.country_code, facts.indicator_code, facts.year, census.year AS population_year,
       1000 * facts.value::DOUBLE / census.value AS per_1000
FROM (FROM stored_panel WHERE indicator_code <> 'SP.POP.TOTL' AND value IS NOT NULL) AS facts
ASOF LEFT JOIN (FROM stored_panel WHERE indicator_code = 'SP.POP.TOTL' AND value > 0) AS census
  ON facts.country_code = census.country_code AND facts.year >= census.year
