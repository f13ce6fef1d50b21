WITH every_row AS (FROM opportunities), deals AS (
    WITH opportunities AS (FROM every_row WHERE loaded_at < '2025-12-12')
    ${latest_opportunity_versions}
), touched AS (
    SELECT opp_id, lead_id, stage_name, amount, close_date,
        (SELECT max(activity_ts) FROM activities AS a
         WHERE a.lead_id = deals.lead_id AND activity_ts < '2025-12-12' AND a.loaded_at < '2025-12-12') AS last_touch_at
    FROM deals
    WHERE NOT regexp_matches(coalesce(stage_name, ''), '(?i)won|lost')
)
SELECT *, (DATE '2025-12-11' - last_touch_at::DATE)::INT AS quiet_days,
    coalesce(close_date < '2025-12-11', false) AS is_overdue
FROM touched
WHERE last_touch_at IS NULL OR last_touch_at < '2025-11-28'
