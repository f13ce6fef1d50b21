-- Every export line with its typed fields and the reason, if any, why it cannot be loaded.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
        FROM crm_exports
), typed AS (
    SELECT *,
        [if(regexp_full_match(v, '[0-9]{1,18}'), try_cast(v AS BIGINT), NULL)
         FOR v IN json_extract_string(body, ['Id', 'LeadId', 'OwnerId'])] AS ids,
        [if(regexp_full_match(v, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
            try_cast(v[1:19] AS TIMESTAMP)
                - to_minutes(coalesce(try_cast(v[20:22] AS INT) * 60 + try_cast(v[20] || v[24:25] AS INT), 0)),
            NULL)
         FOR v IN json_extract_string(body, ['ModifiedAt', 'CreatedDate', 'ActivityTime'])] AS times
    FROM objects
)
SELECT * EXCLUDE (ids, times),
    ids[1] AS record_id, ids[2] AS lead_id, ids[3] AS rep_id,
    times[1] AS modified_at, times[2] AS created_at, times[3] AS activity_ts,
    coalesce((body ->> 'IsDeleted') = 'true', false) AS is_deleted,
    CASE
        WHEN coalesce(object_name, '') NOT IN ('Lead', 'Opportunity', 'Activity', 'Interaction', 'Rep', 'Account')
            THEN 'unknown_object'
        WHEN body IS NULL THEN 'not_json'
        WHEN ids[1] IS NULL THEN 'bad_id'
        WHEN times[1] IS NULL THEN 'bad_time'
    END AS reason
FROM typed
