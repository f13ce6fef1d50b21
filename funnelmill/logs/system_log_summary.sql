SELECT log_date, job_name, count(*) AS events,
    count(*) FILTER (upper(log_level) = 'ERROR') AS errors, count(*) FILTER (upper(log_level) = 'WARN') AS warnings,
    avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms,
    first(error_code ORDER BY same_code DESC, error_code) AS top_error_code
FROM (
    SELECT *, event_time::DATE AS log_date,
        count(error_code) OVER (PARTITION BY event_time::DATE, job_name, error_code) AS same_code
    FROM (${log_details})
)
GROUP BY log_date, job_name
