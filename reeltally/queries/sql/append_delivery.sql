WITH outcomes AS (
    SELECT file_name,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN delivered.movie_id IS NULL THEN 'rejected'
                WHEN logged.movie_id IS NOT NULL THEN 'known'
                WHEN row_number() OVER copies > 1 THEN 'repeated'
                ELSE 'appended' END AS outcome
    FROM {{parsed_review_lines}} AS delivered
    LEFT JOIN (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM reviews) AS logged
      ON logged.movie_id = delivered.movie_id AND logged.user_id IS NOT DISTINCT FROM delivered.user_id
     AND logged.rating IS NOT DISTINCT FROM delivered.rating AND logged.rated_at IS NOT DISTINCT FROM delivered.rated_at
    WINDOW copies AS (
        PARTITION BY delivered.user_id, delivered.movie_id, delivered.rating, delivered.rated_at
        ORDER BY file_name, line_no
    )
)
SELECT file_name, count(*) FILTER (outcome = 'blank') AS blank, count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'known') AS known, count(*) FILTER (outcome = 'repeated') AS repeated,
       count(*) FILTER (outcome = 'appended') AS appended
FROM (SELECT DISTINCT file_name FROM review_lines WHERE file_name[1] NOT IN ('_', '.'))
LEFT JOIN outcomes USING (file_name)
GROUP BY file_name
