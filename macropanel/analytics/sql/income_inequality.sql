WITH {{wide}},
incomes AS (SELECT year, gdp_per_head::DOUBLE AS x, population::DOUBLE AS w FROM wide WHERE gdp_per_head > 0 AND population > 0),
totals AS (SELECT year, count(*)::INTEGER AS country_count, sum(w) AS people, sum(w * x) / sum(w) AS mean_income FROM incomes GROUP BY year),
gaps AS (SELECT year, sum(a.w * b.w * abs(a.x - b.x)) AS gap FROM incomes AS a JOIN incomes AS b USING (year) GROUP BY year)
SELECT year, country_count, mean_income, gap / (2 * people * people * mean_income) AS gini
FROM totals JOIN gaps USING (year)
