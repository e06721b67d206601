run_changes AS (
    SELECT *, (value / nullif(lag(value) OVER series, 0) - 1) * 100 AS change
    FROM loadable
    WINDOW series AS (PARTITION BY run_at, country_code, indicator_code ORDER BY year)
),
derivable AS (SELECT * FROM run_changes QUALIFY coalesce(max(abs(change)) OVER (PARTITION BY run_at), 0) < 99999999.995)
