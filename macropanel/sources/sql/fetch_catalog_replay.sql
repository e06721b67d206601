WITH {{replayed}}
SELECT country_code, indicator_code, page, response_id,
       CASE WHEN response_id IS NULL THEN 'unanswered'
            WHEN failure IS NOT NULL THEN 'failed'
            WHEN len(entries) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       coalesce(len(entries), 0)::INTEGER AS records
FROM replayed
