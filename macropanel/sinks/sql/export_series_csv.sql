SELECT country_code, arg_max(country_name, year) AS country_name,
       indicator_code, arg_max(indicator_name, year) AS indicator_name,
       max(value) FILTER (year = 2010) AS y2010,
       max(value) FILTER (year = 2011) AS y2011,
       max(value) FILTER (year = 2012) AS y2012,
       max(value) FILTER (year = 2013) AS y2013,
       max(value) FILTER (year = 2014) AS y2014,
       max(value) FILTER (year = 2015) AS y2015,
       max(value) FILTER (year = 2016) AS y2016,
       max(value) FILTER (year = 2017) AS y2017,
       max(value) FILTER (year = 2018) AS y2018,
       max(value) FILTER (year = 2019) AS y2019,
       max(value) FILTER (year = 2020) AS y2020,
       max(value) FILTER (year = 2021) AS y2021,
       max(value) FILTER (year = 2022) AS y2022,
       max(value) FILTER (year = 2023) AS y2023
FROM stored_panel
WHERE year BETWEEN 2010 AND 2023
GROUP BY country_code, indicator_code
