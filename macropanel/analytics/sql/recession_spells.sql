WITH growth AS (FROM stored_panel WHERE indicator_code = 'NY.GDP.MKTP.KD.ZG'),
shrinking AS (
    SELECT *, year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS spell FROM growth WHERE value < 0
),
spells AS (
    SELECT country_code, min(year) AS start_year, max(year) AS end_year, min(value) AS worst_growth,
           (product(1 + value::DOUBLE / 100) - 1) * 100 AS total_change_pct
    FROM shrinking GROUP BY country_code, spell
)
SELECT spells.*, growth.value AS next_growth
FROM spells LEFT JOIN growth ON growth.country_code = spells.country_code AND growth.year = end_year + 1
