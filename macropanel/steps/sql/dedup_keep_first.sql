WITH {{cleaned}}
SELECT seq, run_at, country_code, indicator_code, year, value FROM arrivals
