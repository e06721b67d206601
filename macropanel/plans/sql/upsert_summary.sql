WITH {{cleaned}},
{{run_changes}},
writes AS (
    SELECT run_at AS written_at, country_code, indicator_code, year, country_name, stored AS value FROM loadable
    UNION ALL
    SELECT '-infinity'::TIMESTAMPTZ, country_code, indicator_code, year, country_name, value FROM stored_panel
),
loaded_runs AS (
    SELECT run_at FROM arrivals EXCEPT (SELECT run_at FROM cleaned EXCEPT SELECT run_at FROM derivable)
),
tables AS (
    SELECT run_at, country_code, indicator_code, year,
           arg_min(country_name, written_at) AS country_name, arg_max_null(value, written_at) AS value
    FROM loaded_runs JOIN writes ON written_at <= run_at
    GROUP BY run_at, country_code, indicator_code, year
),
summaries AS (
    SELECT run_at, country_code, first(country_name ORDER BY year DESC, country_name DESC) AS country_name,
           {{headline_figures}}::DECIMAL(10, 2) AS avg_gdp_growth
    FROM tables GROUP BY run_at, country_code
),
news AS (
    SELECT * REPLACE (first(country_name) OVER history AS country_name)
    FROM summaries
    WINDOW history AS (PARTITION BY country_code ORDER BY run_at)
    QUALIFY (total_indicators, latest_gdp, latest_population, avg_gdp_growth) IS DISTINCT FROM
            lag((total_indicators, latest_gdp, latest_population, avg_gdp_growth)) OVER history
)
SELECT * EXCLUDE (run_at), run_at AS updated_at
FROM news
QUALIFY run_at = max(run_at) OVER (PARTITION BY country_code)
