SELECT line_id, file_name, reason, line_text FROM upload_lines WHERE reason IS NOT NULL
