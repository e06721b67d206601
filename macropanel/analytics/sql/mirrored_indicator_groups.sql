WITH RECURSIVE contents AS (
    SELECT country_code, indicator_code, string_agg(year || '=' || value, ' ' ORDER BY year) AS content
    FROM stored_panel WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) >= 5
),
copies AS (
    SELECT indicator_code, min(indicator_code) OVER (PARTITION BY country_code, content) AS original
    FROM contents
    QUALIFY indicator_code <> original
),
links AS (SELECT indicator_code AS here, original AS there FROM copies UNION SELECT original, indicator_code FROM copies),
reach AS (
    SELECT original AS indicator_code, original FROM copies
    UNION
    SELECT there, original FROM reach JOIN links ON here = indicator_code
)
SELECT indicator_code, min(original) AS group_code, count(*) OVER (PARTITION BY min(original)) AS group_size
FROM reach
GROUP BY indicator_code
