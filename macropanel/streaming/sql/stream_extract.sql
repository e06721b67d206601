WITH {{records}}
SELECT response_id, pos, run_at, country_code, indicator_code, year, value FROM typed
