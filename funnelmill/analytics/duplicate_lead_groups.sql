WITH RECURSIVE contacts AS (
    SELECT lead_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM leads WHERE contains(email, '@')
    UNION
    SELECT lead_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM leads WHERE length(contact) >= 7
), links AS (
    SELECT lead_id AS one, min(lead_id) OVER (PARTITION BY contact) AS other FROM contacts WHERE lead_id IS NOT NULL
), neighbours AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reachable(origin, lead_id) AS (
    SELECT lead_id, lead_id FROM leads AS l
    WHERE lead_id IS NOT NULL AND NOT EXISTS (FROM links WHERE one = l.lead_id AND other < one)
    UNION
    SELECT origin, other FROM reachable JOIN neighbours ON one = lead_id AND other > origin
)
SELECT lead_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY lead_id
