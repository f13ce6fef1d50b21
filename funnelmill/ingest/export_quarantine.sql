SELECT line_id, file_name, reason, payload FROM (${checked_export_lines}) WHERE reason IS NOT NULL
