WITH rated AS (
    SELECT user_id, movie_id, rated_at, CASE WHEN isfinite(rating) THEN rating END AS stars FROM reviews
), peers AS (
    SELECT DISTINCT ON (user_id, movie_id) user_id, avg(stars) OVER (
        PARTITION BY movie_id ORDER BY user_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS peer_mean
    FROM rated
)
SELECT user_id, count(*) AS review_count, count(DISTINCT movie_id) AS movie_count,
       CAST(min(rated_at) AS DATE) AS first_day, CAST(max(rated_at) AS DATE) AS last_day,
       avg(stars) AS avg_rating, any_value(peer_mean) AS peer_rating
FROM rated JOIN (SELECT user_id, avg(peer_mean) AS peer_mean FROM peers GROUP BY user_id) USING (user_id)
GROUP BY user_id
