WITH {{records}},
streamed AS (
    SELECT country_code, indicator_code, year,
           first(country_name ORDER BY run_at, response_id, pos) AS country_name,
           first(TRY_CAST(({{cents}})::VARCHAR AS DECIMAL(20, 2)) ORDER BY run_at DESC, response_id, pos) AS value,
           first(fetched_at ORDER BY run_at DESC, response_id, pos) AS extracted_at
    FROM (SELECT * FROM typed WHERE {{is_valid}} AND {{fits}})
    GROUP BY country_code, indicator_code, year
)
SELECT country_code, indicator_code, year,
       coalesce(known.country_name, streamed.country_name) AS country_name,
       coalesce(streamed.value, known.value) AS value,
       coalesce(streamed.extracted_at, known.extracted_at) AS extracted_at
FROM stored_panel AS known FULL JOIN streamed USING (country_code, indicator_code, year)
