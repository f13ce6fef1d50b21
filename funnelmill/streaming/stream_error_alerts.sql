SELECT job_name, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(earlier) AS window_start,
    count(*) AS events, count(*) FILTER (upper(log_level) = 'ERROR') AS errors
FROM (${log_details}), unnest([0, 5, 10]) AS starts(earlier)
WHERE event_time IS NOT NULL
GROUP BY 1, 2
HAVING errors >= 3 AND errors * 2 >= events
