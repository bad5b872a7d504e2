SELECT file_name, line
FROM review_lines
WHERE line_no <> 1 AND file_name[1] NOT IN ('_', '.') AND trim(line, ' ') <> ''
