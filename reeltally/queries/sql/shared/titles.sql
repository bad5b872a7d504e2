SELECT movie_id, coalesce(max(title), '') AS title FROM movies GROUP BY movie_id
