WITH gaps AS (
    SELECT lead_id, (epoch_us(activity_ts) - epoch_us(lag(activity_ts) OVER history)) / 3600e6 AS gap,
        rep_id <> lag(rep_id) OVER history AS handed_off
    FROM (SELECT DISTINCT lead_id, activity_ts, rep_id FROM activities WHERE lead_id IS NOT NULL
        AND activity_ts IS NOT NULL)
    WINDOW history AS (PARTITION BY lead_id ORDER BY activity_ts, rep_id NULLS FIRST)
)
SELECT lead_id, count(*) AS touches, max(gap) AS longest_gap_hours, avg(gap) AS avg_gap_hours,
    count(*) FILTER (gap > 7 * 24) AS long_gaps, count(*) FILTER (handed_off) AS handoffs
FROM gaps
GROUP BY lead_id
HAVING count(*) > 1
