SELECT movie_id, count(*) AS review_count FROM reviews GROUP BY movie_id
