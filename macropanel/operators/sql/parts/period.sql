CASE WHEN year < 2000 THEN NULL
     WHEN year <= 2010 THEN '2000s'
     WHEN year <= 2015 THEN '2010-2015'
     WHEN year <= 2020 THEN '2015-2020'
     WHEN year <= 2025 THEN '2020s' END
