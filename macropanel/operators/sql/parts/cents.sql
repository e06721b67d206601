CASE WHEN abs(value * 100 - trunc(value * 100)) = 0.5 THEN 2 * round(value * 100 / 2) ELSE round(value * 100) END / 100
