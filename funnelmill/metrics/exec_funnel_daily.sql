WITH days AS (SELECT DATE '2025-12-11' AS d)
SELECT * FROM (${exec_funnel_of_days})
