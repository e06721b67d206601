SELECT country_code, indicator_code, own.year, 100 * own.value::DOUBLE / base.value AS index_value
FROM stored_panel AS own JOIN stored_panel AS base USING (country_code, indicator_code)
WHERE base.year = 2010 AND base.value > 0 AND own.value IS NOT NULL
