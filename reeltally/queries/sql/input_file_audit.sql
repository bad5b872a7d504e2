WITH lines AS (
    SELECT 'movies' AS folder, *, split_part(line, ',', 1) AS id FROM movie_lines
    UNION ALL
    SELECT 'reviews', *, split_part(line, ',', 2) FROM review_lines
)
SELECT folder, file_name, file_name[1] IN ('_', '.') AS hidden, count(*) AS line_count,
       count(*) FILTER (line_no <> 1 AND trim(line, ' ') = '') AS blank_lines,
       CASE WHEN hidden THEN 0 ELSE count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') END AS data_lines,
       bool_or(line_no = 1 AND regexp_full_match(id, ' *[+-]?[0-9]+ *') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
           AS header_is_data
FROM lines
GROUP BY folder, file_name
