SELECT user_id, movie_id, rating, rated_at
FROM reviews
WHERE user_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
