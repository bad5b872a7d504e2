SELECT user_id, movie_id, avg(rating) AS vote
FROM reviews
WHERE user_id IS NOT NULL AND isfinite(rating)
GROUP BY ALL
