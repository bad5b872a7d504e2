WITH windowed AS (
    SELECT CAST(date_trunc('week', rated_at) AS DATE) - unnest([0, 7, 14, 21]) AS window_start, movie_id, rating
    FROM reviews WHERE loaded_on - CAST(rated_at AS DATE) BETWEEN 0 AND 7
)
SELECT window_start, movie_id, count(*) AS review_count, avg(rating) FILTER (isfinite(rating)) AS avg_rating
FROM windowed
GROUP BY window_start, movie_id
HAVING count(*) > 10
