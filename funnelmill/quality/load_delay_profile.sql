SELECT table_name, delay_days, count(*) AS row_count, covered_share
FROM (
    SELECT table_name, greatest(loaded_at::DATE - d, 0)::INT AS delay_days,
        cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS covered_share
    FROM (${funnel_events})
)
GROUP BY ALL
