SELECT * EXCLUDE (rep_name) FROM (${rep_activity_of_all_days})
