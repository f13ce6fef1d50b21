SELECT * FROM (${checked_export_lines})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY object_name, record_id ORDER BY modified_at DESC, line_id DESC) = 1
