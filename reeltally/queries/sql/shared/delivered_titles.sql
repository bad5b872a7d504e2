SELECT movie_id, max(title) AS title FROM {{parsed_movie_lines}} WHERE movie_id IS NOT NULL GROUP BY movie_id
