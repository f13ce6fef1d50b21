WITH days AS (SELECT d FROM (${half_year_days}) ANTI JOIN run_log ON metric_date = d)
SELECT *, 1::BIGINT AS runs_logged FROM (${control_totals_of_days})
