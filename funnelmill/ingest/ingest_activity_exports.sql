SELECT line_id, record_id AS activity_id, lead_id, rep_id, activity_ts, body ->> 'Type' AS activity_type,
    modified_at, is_deleted,
    ((body ->> 'LeadId') IS NOT NULL AND lead_id IS NULL)::INT
        + ((body ->> 'OwnerId') IS NOT NULL AND rep_id IS NULL)::INT
        + ((body ->> 'ActivityTime') IS NOT NULL AND activity_ts IS NULL)::INT AS bad_fields
FROM (${checked_export_lines})
WHERE object_name = 'Activity' AND reason IS NULL
