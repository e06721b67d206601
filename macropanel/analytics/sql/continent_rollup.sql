WITH {{wide}},
totals AS (
    SELECT year, if(grouping(continent) = 1, 'all', 'continent') AS level, continent, count(*)::INTEGER AS country_count,
           sum(gdp) AS total_gdp, sum(population) AS total_population,
           sum(gdp * growth)::DOUBLE / sum(gdp) FILTER (growth IS NOT NULL) AS weighted_growth
    FROM wide LEFT JOIN continent_map USING (country_code)
    WHERE gdp > 0 AND population > 0
    GROUP BY year, ROLLUP (continent)
)
SELECT * EXCLUDE (weighted_growth),
       total_gdp::DOUBLE / sum(total_gdp) FILTER (level = 'all') OVER (PARTITION BY year) AS gdp_share, weighted_growth
FROM totals
