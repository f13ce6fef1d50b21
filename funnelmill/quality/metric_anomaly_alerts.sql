WITH events AS (${funnel_events}), daily AS (
    SELECT days.d, metric_name,
        (SELECT count(*) FROM events WHERE table_name = counted_table AND d = days.d) AS metric_value
    FROM (${half_year_days}) AS days,
        (VALUES ('leads_created', 'leads'), ('touches', 'activities'), ('opps_created', 'opportunities'))
            AS metrics(metric_name, counted_table)
)
SELECT today.d AS metric_date, metric_name, today.metric_value, median(earlier.metric_value) AS baseline,
    CASE WHEN today.metric_value > 2 * baseline THEN 'high'
        WHEN today.metric_value < baseline / 2 THEN 'low' END AS alert
FROM daily AS today JOIN daily AS earlier USING (metric_name)
WHERE today.d >= '2025-09-01' AND today.d - earlier.d IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY 1, 2, 3
