SELECT movie_id, coalesce(max(m.title), '') AS title, count(*) AS row_count,
       count(DISTINCT m.title) AS title_count
FROM movies m
GROUP BY movie_id
