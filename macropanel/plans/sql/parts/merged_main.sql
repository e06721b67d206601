delivered AS (
    SELECT country_code, indicator_code, year,
           arg_min(country_name, run_at) AS country_name,
           arg_min(indicator_name, run_at) AS indicator_name,
           arg_max(stored, run_at) AS value,
           arg_max(extracted_at, run_at) AS extracted_at,
           min(run_at) AS loaded_at
    FROM loadable
    GROUP BY country_code, indicator_code, year
),
inserted AS (
    SELECT country_code, country_name, indicator_code, indicator_name, year, value,
           {{decade}} AS decade, {{period}} AS period, continent, extracted_at, loaded_at
    FROM delivered
    ANTI JOIN stored_panel USING (country_code, indicator_code, year)
    LEFT JOIN continent_map USING (country_code)
),
merged_main AS (
    SELECT known.* REPLACE (coalesce(delivered.value, known.value) AS value,
                            coalesce(delivered.extracted_at, known.extracted_at) AS extracted_at)
    FROM stored_panel AS known LEFT JOIN delivered USING (country_code, indicator_code, year)
    UNION ALL
    SELECT * FROM inserted
)
