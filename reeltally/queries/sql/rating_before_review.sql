SELECT user_id, movie_id, rating, rated_at, count(*) OVER earlier AS prior_count,
       avg(rating) OVER earlier AS prior_avg
FROM reviews
WHERE rated_at IS NOT NULL AND isfinite(rating)
WINDOW earlier AS (
    PARTITION BY movie_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
