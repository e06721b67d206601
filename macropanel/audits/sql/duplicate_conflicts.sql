SELECT min(seq) AS kept_seq, run_at, country_code, indicator_code, year, count(*) AS copies,
       arg_min(value, seq) AS kept_value, count(DISTINCT value) AS distinct_values,
       isnan(arg_min(value, seq)) AND NOT bool_and(isnan(value)) AS lost_to_nan
FROM (SELECT DISTINCT * FROM observations WHERE value IS NOT NULL)
GROUP BY run_at, country_code, indicator_code, year
HAVING count(*) > 1
