SELECT file_id, position, layout, raw_id, raw_label FROM label_entries
