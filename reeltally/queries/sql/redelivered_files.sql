WITH files AS (
    SELECT file_name, count(*) AS line_count, string_agg(line, chr(10) ORDER BY line) AS content
    FROM review_lines WHERE line_no <> 1 AND file_name[1] NOT IN ('_', '.') GROUP BY file_name
)
SELECT file_name, line_count, min(file_name) OVER alike AS first_file, count(*) OVER alike AS copies
FROM files
WINDOW alike AS (PARTITION BY content)
