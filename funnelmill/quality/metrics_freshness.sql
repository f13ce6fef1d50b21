WITH logged AS (
    SELECT d, count(finished_at) AS runs, max(finished_at) AS last_finished_at
    FROM (${half_year_days}) LEFT JOIN run_log ON metric_date = d
    GROUP BY d
)
SELECT d AS metric_date, runs, last_finished_at, count(loaded_at) AS source_rows,
    count(loaded_at) FILTER (runs = 0 OR loaded_at > last_finished_at) AS unseen_rows,
    CASE WHEN runs = 0 THEN 'missing' WHEN unseen_rows > 0 THEN 'stale' ELSE 'fresh' END AS freshness
FROM logged LEFT JOIN (${funnel_events}) USING (d)
GROUP BY d, runs, last_finished_at
