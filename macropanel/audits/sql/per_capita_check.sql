WITH {{wide}}
SELECT country_code, year, gdp_per_head AS reported, gdp::DOUBLE / population AS implied,
       (gdp_per_head / implied - 1) * 100 AS gap_pct
FROM wide
WHERE gdp > 0 AND population > 0 AND 20 * abs(gdp_per_head * population - gdp) > gdp
