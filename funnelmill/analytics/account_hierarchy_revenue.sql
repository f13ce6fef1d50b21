WITH RECURSIVE placed(account_id, root_account_id, depth) AS (
    SELECT account_id, account_id, 0 FROM accounts AS a
    WHERE NOT EXISTS (FROM accounts WHERE account_id = a.parent_account_id)
    UNION ALL
    SELECT child.account_id, root_account_id, depth + 1
    FROM placed JOIN accounts AS child ON child.parent_account_id = placed.account_id
), own AS (
    SELECT account_id, root_account_id, depth,
        (SELECT coalesce(sum(amount), 0) FROM opportunities
         WHERE account_id = a.account_id AND stage_name ILIKE '%won%')::DECIMAL(24, 2) AS own_revenue
    FROM accounts AS a LEFT JOIN placed USING (account_id)
), families AS (
    SELECT root_account_id, count(*) AS family_size, sum(own_revenue)::DECIMAL(24, 2) AS family_revenue
        FROM own GROUP BY 1
)
SELECT * FROM own LEFT JOIN families USING (root_account_id)
