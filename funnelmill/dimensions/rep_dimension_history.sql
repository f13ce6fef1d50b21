WITH states AS (
    SELECT rep_id, NULL::TIMESTAMP AS valid_from, rep_name, team, false AS is_deleted FROM reps
    UNION ALL
    SELECT -1, NULL, 'Unassigned', NULL, false WHERE -1 NOT IN (SELECT rep_id FROM reps)
    UNION ALL
    SELECT record_id, modified_at, body ->> 'Name', body ->> 'Team', is_deleted
    FROM (${checked_export_lines})
    WHERE object_name = 'Rep' AND reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY record_id, modified_at)
), changes AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY rep_id ORDER BY valid_from NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER history
        OR rep_name IS DISTINCT FROM lag(rep_name) OVER history OR team IS DISTINCT FROM lag(team) OVER history
)
SELECT rep_id, valid_from, lead(valid_from) OVER (PARTITION BY rep_id ORDER BY valid_from NULLS FIRST) AS valid_to,
    rep_name, team
FROM changes
QUALIFY NOT is_deleted
