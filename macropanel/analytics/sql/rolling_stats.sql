WITH known AS (FROM stored_panel WHERE value IS NOT NULL)
SELECT country_code, indicator_code, own.year, count(*)::INTEGER AS window_values,
       (sign(sum(near.value)) * ((abs(sum(near.value) * 2000000)::HUGEINT + count(*)) // (2 * count(*))) * 0.000001)
       ::DECIMAL(24, 6) AS moving_mean,
       stddev_samp(near.value - own.value) AS moving_stddev
FROM known AS own JOIN known AS near USING (country_code, indicator_code)
WHERE near.year BETWEEN own.year - 4 AND own.year
GROUP BY country_code, indicator_code, own.year
