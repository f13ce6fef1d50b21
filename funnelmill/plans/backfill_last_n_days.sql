WITH days AS (SELECT DATE '2025-12-12' - back::INT AS d FROM generate_series(1, 30) AS counted(back))
SELECT *, 1::BIGINT AS runs_logged FROM (${control_totals_of_days})
