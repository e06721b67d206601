SELECT DISTINCT seq, year, {{period}} AS period FROM observations
