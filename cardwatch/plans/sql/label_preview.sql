SELECT file_id, position, layout, raw_id, raw_label FROM label_entries
ORDER BY file_id, position LIMIT 3
