WITH owners AS (
    SELECT title, count(DISTINCT m.movie_id) AS ids, CASE WHEN ids = 1 THEN min(m.movie_id) END AS movie_id
    FROM movies m WHERE title <> '' GROUP BY title
)
SELECT file_name, line_no, title, s.review_count AS saved_count, coalesce(ids, 0) AS candidates, movie_id,
       CASE WHEN ids = 1 THEN coalesce(c.review_count, 0) END AS current_count
FROM {{saved_counts}} s LEFT JOIN owners USING (title) LEFT JOIN {{counts}} c USING (movie_id)
