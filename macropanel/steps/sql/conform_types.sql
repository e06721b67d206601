SELECT DISTINCT * REPLACE (TRY_CAST(value::VARCHAR AS DECIMAL(20, 2)) AS value)
FROM (SELECT * FROM observations WHERE {{fits}})
