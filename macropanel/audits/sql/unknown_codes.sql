WITH strays AS (
    SELECT DISTINCT seq, country_code, country_name
    FROM observations ANTI JOIN countries USING (country_code)
    WHERE country_code IS NOT NULL
),
suggestions AS (
    SELECT strays.country_code, countries.country_code AS suggested_code, count(*) AS matches
    FROM strays JOIN countries USING (country_name)
    GROUP BY strays.country_code, countries.country_code, catalog_pos
    QUALIFY row_number() OVER (PARTITION BY strays.country_code ORDER BY count(*) DESC, catalog_pos) = 1
)
SELECT country_code, row_count, suggested_code, coalesce(matches, 0) AS matching_rows
FROM (SELECT country_code, count(*) AS row_count FROM strays GROUP BY country_code)
LEFT JOIN suggestions USING (country_code)
