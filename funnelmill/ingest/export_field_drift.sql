SELECT object_name, field_name, count(*) AS lines,
    count(*) FILTER (json_type(body, '/' || field_name) = 'NULL') AS null_lines,
    min(exported_at) AS first_seen, max(exported_at) AS last_seen,
    CASE object_name
        WHEN 'Lead'
            THEN field_name IN ('Id', 'ModifiedAt', 'IsDeleted', 'OwnerId', 'CreatedDate', 'LeadSource', 'Status')
        WHEN 'Opportunity'
            THEN field_name IN ('Id', 'ModifiedAt', 'IsDeleted', 'LeadId', 'Amount', 'CloseDate', 'StageName')
        WHEN 'Activity'
            THEN field_name IN ('Id', 'ModifiedAt', 'IsDeleted', 'LeadId', 'OwnerId', 'ActivityTime', 'Type')
        WHEN 'Interaction' THEN field_name IN ('Id', 'ModifiedAt', 'IsDeleted', 'LeadId', 'InteractionTime', 'Channel')
        WHEN 'Rep' THEN field_name IN ('Id', 'ModifiedAt', 'IsDeleted', 'Name', 'ManagerId', 'Team')
        WHEN 'Account' THEN field_name IN ('Id', 'ModifiedAt', 'IsDeleted', 'Name', 'ParentId', 'Industry')
        ELSE false
    END AS expected
FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM (${checked_export_lines}))
GROUP BY object_name, field_name
