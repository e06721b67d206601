WITH {{records}}
SELECT response_id, pos, pages, total, country_id, iso3, country_name, indicator_code, date_text, value FROM records
