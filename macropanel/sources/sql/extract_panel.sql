WITH {{records}}
SELECT response_id, pos, run_at, country_code, country_name, indicator_code, indicator_name, year, value,
       fetched_at AS extracted_at
FROM extracted
