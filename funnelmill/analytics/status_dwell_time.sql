SELECT from_status, status AS to_status, count(*) AS moves, count(DISTINCT lead_id) AS lead_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS move_share,
    avg(stay) AS avg_days, median(stay) AS median_days
FROM (SELECT *, (epoch_us(changed_at) - epoch_us(from_time)) / 86400e6 AS stay FROM (${status_entries}))
WHERE from_status IS NOT NULL
GROUP BY from_status, status
