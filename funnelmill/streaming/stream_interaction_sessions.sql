WITH marked AS (
    SELECT *, interaction_ts > lag(interaction_ts) OVER history + INTERVAL 30 MINUTE AS after_silence
    FROM interactions
    WHERE lead_id IS NOT NULL AND loaded_at <= interaction_ts + INTERVAL 168 HOUR
    WINDOW history AS (PARTITION BY lead_id ORDER BY interaction_ts)
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY lead_id ORDER BY interaction_ts) AS visit FROM marked
)
SELECT lead_id, min(interaction_ts) AS session_start, max(interaction_ts) AS session_end,
    count(*) AS interaction_count, count(DISTINCT channel) AS channel_count
FROM numbered
GROUP BY lead_id, visit
