SELECT * FROM (${rep_activity_of_all_days}) WHERE metric_date IN (${quarter_days})
