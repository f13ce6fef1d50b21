SELECT object_name, record_id, modified_at, line_id, is_deleted, payload FROM (${newest_export_lines})
