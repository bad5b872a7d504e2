SELECT DISTINCT user_id, movie_id FROM reviews WHERE user_id IS NOT NULL
