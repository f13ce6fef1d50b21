WITH days AS (${quarter_days})
SELECT * FROM (${exec_funnel_of_days})
