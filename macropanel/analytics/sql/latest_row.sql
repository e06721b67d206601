SELECT *, year = max(year) OVER () AS is_current
FROM stored_panel
QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code)
