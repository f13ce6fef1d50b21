WITH days AS (SELECT DATE '2025-12-11' AS d)
SELECT *, 2::BIGINT AS runs_logged FROM (${control_totals_of_days})
