SELECT *, coalesce(details ->> 'job', 'Unknown') AS job_name,
    try_cast(regexp_extract(details ->> 'duration_ms', '^\d{1,15}$') AS BIGINT) AS duration_ms,
    details ->> '$.error.code' AS error_code
FROM (
    SELECT *, CASE WHEN json_valid(extra_json) AND regexp_matches(extra_json, '^\s*\{') THEN extra_json END AS details
    FROM system_log
)
