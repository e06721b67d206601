WITH labels AS (
    SELECT 'country' AS kind, country_code AS code, country_name AS name, year FROM stored_panel
    UNION ALL
    SELECT 'indicator', indicator_code, indicator_name, year FROM stored_panel
)
SELECT kind, code, name, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM labels
GROUP BY kind, code, name
QUALIFY count(*) OVER (PARTITION BY kind, code) > 1
