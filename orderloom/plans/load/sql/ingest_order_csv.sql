SELECT * EXCLUDE (line_id, file_name) FROM order_lines
