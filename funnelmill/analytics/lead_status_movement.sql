WITH stays AS (
    SELECT status, changed_at::DATE AS entered_on, (lead(changed_at) OVER history)::DATE AS left_on,
        lead(place) OVER history - place AS climb
    FROM (SELECT *, list_position(['New', 'Contacted', 'Qualified', 'Converted'], status) AS place
        FROM (${status_entries}))
    WINDOW history AS (PARTITION BY lead_id ORDER BY changed_at, change_id)
)
SELECT d AS metric_date, status,
    count(*) FILTER (entered_on <= d AND (left_on IS NULL OR left_on > d)) AS leads_in_stage,
    count(*) FILTER (entered_on = d) AS entered, count(*) FILTER (left_on = d) AS exited_stage,
    count(*) FILTER (left_on = d AND climb > 0) AS moved_forward,
    count(*) FILTER (left_on = d AND climb < 0) AS moved_backward
FROM stays, (${half_year_days})
GROUP BY d, status
