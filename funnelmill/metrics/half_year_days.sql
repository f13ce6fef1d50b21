SELECT d::DATE AS d FROM generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(d)
