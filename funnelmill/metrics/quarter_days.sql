SELECT d::DATE AS d FROM generate_series(DATE '2025-10-01', DATE '2025-12-11', INTERVAL 1 DAY) AS days(d)
