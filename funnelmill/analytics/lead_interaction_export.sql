SELECT lead_id, created_at, rep_name, sum(seen)::BIGINT AS interaction_count
FROM (
    SELECT lead_id, created_at,
        (SELECT rep_name FROM reps WHERE rep_id = one.rep_id) AS rep_name,
        (SELECT count(interaction_id) FROM interactions WHERE lead_id = one.lead_id) AS seen
    FROM leads AS one
)
GROUP BY ALL
