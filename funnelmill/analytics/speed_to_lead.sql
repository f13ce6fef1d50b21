WITH waits AS (
    SELECT coalesce((SELECT rep_id FROM reps WHERE rep_id = l.rep_id), -1) AS rep_id,
        ((SELECT epoch_us(min(activity_ts)) FROM activities WHERE lead_id = l.lead_id) - epoch_us(created_at)) / 3600e6
            AS wait
    FROM leads AS l
    WHERE created_at IS NOT NULL
)
SELECT rep_id, count(*) AS lead_count, count(*) - count(wait) AS untouched,
    count(*) FILTER (wait <= 1) AS within_1h, count(*) FILTER (wait <= 24) AS within_24h,
    list(wait ORDER BY wait NULLS LAST)[ceil(count(wait) / 2)::INT] AS p50_hours,
    list(wait ORDER BY wait NULLS LAST)[ceil(9 * count(wait) / 10)::INT] AS p90_hours
FROM waits
GROUP BY rep_id
