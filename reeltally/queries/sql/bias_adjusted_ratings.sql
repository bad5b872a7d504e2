WITH RECURSIVE rated AS MATERIALIZED (
    SELECT user_id, movie_id, rating, avg(rating) OVER () AS mean
    FROM reviews WHERE user_id IS NOT NULL AND isfinite(rating)
), offsets AS (
    SELECT 1 AS step, movie_id, sum(rating - mean) / (count(*) + 10) AS movie_offset FROM rated GROUP BY movie_id
    UNION ALL
    SELECT step + 1, movie_id, sum(rating - mean - user_offset) / (count(*) + 10)
    FROM rated JOIN (
        SELECT step, user_id, sum(rating - mean - movie_offset) / (count(*) + 10) AS user_offset
        FROM rated JOIN offsets USING (movie_id) WHERE step < 10 GROUP BY step, user_id
    ) USING (user_id)
    GROUP BY step, movie_id
)
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
       any_value(mean + movie_offset) AS adjusted_rating
FROM rated JOIN offsets USING (movie_id)
WHERE step = 10
GROUP BY movie_id
