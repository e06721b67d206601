WITH {{wide}},
trade AS (
    SELECT country_code, year, exports_pct - imports_pct AS balance_pct, exports_pct + imports_pct AS openness_pct,
           balance_pct::DOUBLE / 100 * gdp AS balance_dollars
    FROM wide WHERE exports_pct IS NOT NULL AND imports_pct IS NOT NULL
)
SELECT *, sum(balance_dollars) OVER (PARTITION BY country_code ORDER BY year) AS running_dollars FROM trade
