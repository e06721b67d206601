SELECT DISTINCT seq, year, {{decade}} AS decade FROM observations
