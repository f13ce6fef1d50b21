WITH RECURSIVE members(head, member) AS (
    SELECT rep_id, rep_id FROM reps
    UNION
    SELECT head, rep_id FROM members JOIN reps ON manager_id = member
), own AS (
    SELECT rep_id AS member,
        (SELECT count(*) FROM activities WHERE rep_id = r.rep_id) AS touches,
        (SELECT coalesce(sum(amount), 0) FROM opportunities JOIN leads USING (lead_id)
         WHERE rep_id = r.rep_id AND stage_name ILIKE '%won%') AS revenue
    FROM reps AS r
)
SELECT head AS rep_id, count(*) AS org_size,
    (sum(touches) FILTER (member = head))::BIGINT AS own_touches,
    (sum(revenue) FILTER (member = head))::DECIMAL(24, 2) AS own_revenue,
    sum(touches)::BIGINT AS org_touches, sum(revenue)::DECIMAL(24, 2) AS org_revenue
FROM members JOIN own USING (member)
GROUP BY head
