WITH touches AS (
    SELECT lead_id, activity_ts, min(activity_ts) OVER (PARTITION BY lead_id) AS first_touch_at,
        CASE WHEN loaded_at < '2025-10-01' THEN 1 WHEN loaded_at < '2025-12-01' THEN 2 ELSE 3 END AS batch
    FROM activities
    WHERE lead_id IS NOT NULL AND activity_ts IS NOT NULL
)
SELECT lead_id, first_touch_at, min(batch) AS first_batch,
    min(batch) FILTER (activity_ts = first_touch_at) AS changed_batch
FROM touches
GROUP BY lead_id, first_touch_at
