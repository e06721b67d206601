WITH {{replayed}}
SELECT country_code, indicator_code, page, status, error, body FROM judged SEMI JOIN replayed USING (response_id)
