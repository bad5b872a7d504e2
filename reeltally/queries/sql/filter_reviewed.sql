SELECT *, movie_id IN (SELECT movie_id FROM movies) AS in_catalog FROM {{popularity}}
