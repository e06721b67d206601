WITH exact AS (SELECT *, value::DECIMAL(24, 4) AS fine FROM stored_panel WHERE value IS NOT NULL),
centred AS (
    SELECT *, median(fine) OVER series AS middle FROM exact
    WINDOW series AS (PARTITION BY country_code, indicator_code)
    QUALIFY count(*) OVER series >= 8
),
spread AS (SELECT *, median(abs(fine - middle)) OVER (PARTITION BY country_code, indicator_code) AS usual FROM centred)
SELECT country_code, indicator_code, year, value, middle::DOUBLE AS series_median, usual::DOUBLE AS mad,
       (fine - middle)::DOUBLE / usual AS score
FROM spread
WHERE usual > 0 AND abs(fine - middle) > 10 * usual
