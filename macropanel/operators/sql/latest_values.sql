WITH {{cleaned}},
latest AS (
    SELECT run_at, country_code, indicator_code,
           arg_max(country_name, year) AS country_name,
           arg_max(indicator_name, year) AS indicator_name,
           max(year) AS year,
           arg_max(value, year) AS value,
           arg_max(extracted_at, year) AS extracted_at
    FROM valid
    WHERE indicator_code IS NOT NULL
    GROUP BY run_at, country_code, indicator_code
)
SELECT latest.*, {{decade}} AS decade, {{period}} AS period, continent
FROM latest LEFT JOIN continent_map USING (country_code)
