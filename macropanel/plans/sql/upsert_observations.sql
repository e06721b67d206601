WITH {{cleaned}},
{{merged_main}}
SELECT * FROM merged_main
