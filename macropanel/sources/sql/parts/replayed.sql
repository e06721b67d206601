{{responses}},
answers AS (
    SELECT * FROM responses
    WHERE start_year = 2010 AND end_year = 2023
    QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, page ORDER BY response_id DESC) = 1
),
requests AS (
    SELECT country_code, indicator_code, unnest(generate_series(1, greatest(pages, 1)))::INTEGER AS page
    FROM (SELECT country_code, indicator_code FROM countries, indicators)
    LEFT JOIN (SELECT * FROM answers WHERE page = 1) USING (country_code, indicator_code)
),
replayed AS (SELECT * FROM requests LEFT JOIN answers USING (country_code, indicator_code, page))
