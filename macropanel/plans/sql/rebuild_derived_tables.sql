WITH {{stored_changes}},
placed AS (
    SELECT *, {{decade}} AS own_decade,
           avg(value) OVER (PARTITION BY country_code, indicator_code, {{decade}}) AS decade_mean
    FROM stored_changes
)
SELECT country_code, indicator_code, max(year) AS latest_year, arg_max(value, year) AS latest_value,
       arg_max_null(yoy_change, year) AS latest_change, count(yoy_change)::INTEGER AS change_rows,
       count(DISTINCT own_decade)::INTEGER AS decade_rows, arg_max(decade_mean, year) AS latest_decade_mean
FROM placed
GROUP BY country_code, indicator_code
