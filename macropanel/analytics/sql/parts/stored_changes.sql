stored_changes AS (
    SELECT *, (value::DOUBLE / nullif(lag(value) OVER series, 0) - 1) * 100 AS yoy_change
    FROM stored_panel
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY country_code, indicator_code ORDER BY year)
)
