SELECT run_at, count(value) = 0 AS is_empty FROM observations GROUP BY run_at
