WITH days AS (SELECT metric_date AS d FROM (${metrics_freshness}) WHERE freshness = 'stale')
SELECT *, 1 + (SELECT count(*) FROM run_log WHERE metric_date = totals.metric_date) AS runs_logged
FROM (${control_totals_of_days}) AS totals
