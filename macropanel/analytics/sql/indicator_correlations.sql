WITH tracked AS (FROM stored_panel SEMI JOIN indicators USING (indicator_code) WHERE value IS NOT NULL)
SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b, count(*) AS points,
       CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END AS correlation
FROM tracked AS a JOIN tracked AS b USING (country_code, year)
WHERE a.indicator_code < b.indicator_code
GROUP BY 1, 2
HAVING count(*) >= 3
