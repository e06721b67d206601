SELECT country_code, count(DISTINCT indicator_code) AS indicators FROM stored_panel GROUP BY country_code
