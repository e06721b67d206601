WITH {{cleaned}}
SELECT valid.*, {{decade}} AS decade, {{period}} AS period, continent
FROM valid LEFT JOIN continent_map USING (country_code)
