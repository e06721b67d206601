WITH {{wide}}
SELECT * FROM wide
