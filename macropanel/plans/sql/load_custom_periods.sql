WITH {{cleaned}},
accepted AS (
    SELECT *, TRY_CAST(value::VARCHAR AS DECIMAL(20, 2)) AS stored
    FROM cleaned
    QUALIFY bool_and({{fits}} AND year >= 1990) OVER (PARTITION BY run_at)
)
SELECT country_code, arg_min(country_name, run_at) AS country_name,
       indicator_code, arg_min(indicator_name, run_at) AS indicator_name,
       year, arg_max(stored, run_at) AS value, {{decade}} AS decade,
       CASE WHEN year <= 1998 THEN '1990-1998'
            WHEN year <= 2007 THEN '1999-2007'
            WHEN year <= 2019 THEN '2008-2019'
            WHEN year <= 2025 THEN '2020-2025' END AS period,
       continent, arg_max(extracted_at, run_at) AS extracted_at, min(run_at) AS loaded_at
FROM accepted LEFT JOIN continent_map USING (country_code)
GROUP BY country_code, indicator_code, year, continent
