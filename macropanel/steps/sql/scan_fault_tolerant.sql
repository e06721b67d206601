WITH {{responses}}
SELECT response_id, run_at, country_code, indicator_code, page, failure, len(entries)::INTEGER AS records FROM responses
