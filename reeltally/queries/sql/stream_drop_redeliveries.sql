SELECT user_id, movie_id, rating, rated_at, min(loaded_on) AS loaded_on
FROM reviews
GROUP BY user_id, movie_id, rating, rated_at
