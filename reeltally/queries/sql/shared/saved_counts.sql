SELECT file_name, line_no, TRY_CAST(fields[1] AS BIGINT) AS review_count, fields[2] AS title
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM count_report_lines)
WHERE file_name[1] NOT IN ('_', '.') AND len(fields) >= 2
  AND regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') AND review_count IS NOT NULL
