{{responses}},
listed AS (
    SELECT response_id, run_at, fetched_at, pages, total,
           country_code AS asked_country, indicator_code AS asked_indicator,
           (generate_subscripts(entries, 1) - 1)::INTEGER AS pos, unnest(entries) AS entry
    FROM responses
),
records AS (
    SELECT * EXCLUDE (entry),
           entry ->> '$.country.id' AS country_id,
           entry ->> '$.countryiso3code' AS iso3,
           coalesce(nullif(iso3, ''), country_id) AS country_code,
           entry ->> '$.country.value' AS country_name,
           entry ->> '$.indicator.id' AS indicator_code,
           entry ->> '$.indicator.value' AS indicator_name,
           entry ->> '$.date' AS date_text,
           entry ->> '$.value' AS value_text,
           if(regexp_full_match(date_text, '[0-9]{4}'), TRY_CAST(date_text AS INTEGER), NULL) AS year,
           if(regexp_full_match(value_text, 'NaN|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'),
              TRY_CAST(value_text AS DOUBLE), NULL) AS value,
           CASE WHEN value_text IS NULL THEN NULL
                WHEN json_type(entry, '$.country') IS DISTINCT FROM 'OBJECT' THEN 'no_country'
                WHEN json_type(entry, '$.indicator') IS DISTINCT FROM 'OBJECT' THEN 'no_indicator'
                WHEN year IS NULL THEN 'bad_date'
                WHEN value IS NULL THEN 'bad_value' END AS fault
    FROM listed
),
typed AS (SELECT * FROM records WHERE value_text IS NOT NULL AND fault IS NULL),
extracted AS (SELECT * FROM typed WHERE run_at NOT IN (SELECT run_at FROM records WHERE fault IS NOT NULL))
