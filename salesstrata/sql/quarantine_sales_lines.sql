SELECT file_name, line_no, line, CASE WHEN len(raw) != 9 THEN 'field_count' ELSE 'not_integer' END AS reason
FROM drop_lines_parsed WHERE NOT valid
