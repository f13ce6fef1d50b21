-- The changes that bring a lead into another status, each with the one before it.
WITH entries AS (
    SELECT * FROM (
        SELECT DISTINCT change_id, lead_id, changed_at, coalesce(new_status, 'Unknown') AS status
        FROM lead_status_changes
        WHERE lead_id IS NOT NULL AND changed_at IS NOT NULL
    )
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id)
)
SELECT *, lag(status) OVER history AS from_status, lag(changed_at) OVER history AS from_time
FROM entries
WINDOW history AS (PARTITION BY lead_id ORDER BY changed_at, change_id)
