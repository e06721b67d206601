coalesce(country_code IS NOT NULL AND year >= 2000, false)
