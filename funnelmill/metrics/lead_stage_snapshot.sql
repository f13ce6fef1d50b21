SELECT d AS metric_date, coalesce(status, 'Unknown') AS status, count(*) AS leads_in_status,
    avg(greatest(d - created_at::DATE, 0)) FILTER (created_at IS NOT NULL) AS avg_age_days
FROM leads, (${quarter_days})
GROUP BY 1, 2
