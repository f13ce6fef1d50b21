WITH touched AS (
    SELECT lead_id, count(activity_ts) AS touches, min(activity_ts) AS first_touch_at, max(activity_ts) AS last_touch_at
    FROM activities GROUP BY lead_id
), dealt AS (
    SELECT lead_id, count(*) AS opps FROM opportunities GROUP BY lead_id
)
SELECT lead_id, created_at, coalesce(touches, 0) AS touches, first_touch_at, last_touch_at, coalesce(opps, 0) AS opps,
    CASE WHEN touches > 0 THEN if(opps > 0, 'Converted to Opportunity', 'Engaged') ELSE 'Unengaged' END AS lead_stage,
    (epoch_us(first_touch_at) - epoch_us(created_at)) / 86400e6 AS days_to_first_touch
FROM (SELECT lead_id, min(created_at) AS created_at FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id)
    LEFT JOIN touched USING (lead_id) LEFT JOIN dealt USING (lead_id)
