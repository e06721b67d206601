CAST(floor(year / 10) * 10 AS INTEGER)
