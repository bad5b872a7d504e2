WITH checked AS (
    SELECT 'movies' AS folder, file_name, line_no, line,
           CASE WHEN field_count < 2 THEN 'short' WHEN movie_id IS NULL THEN 'bad_id' END AS reason
    FROM {{parsed_movie_lines}}
    UNION ALL
    SELECT 'reviews', file_name, line_no, line,
           CASE WHEN field_count < 2 THEN 'short' WHEN movie_id IS NULL THEN 'bad_id'
                WHEN rating IS NULL THEN 'bad_rating' END
    FROM {{parsed_review_lines}}
)
SELECT *, reason <> 'bad_rating' AS stops_count_report
FROM checked
WHERE reason IS NOT NULL AND trim(line, ' ') <> ''
