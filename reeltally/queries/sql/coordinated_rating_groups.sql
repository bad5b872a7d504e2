WITH RECURSIVE pushes AS (
    SELECT DISTINCT user_id, movie_id, CAST(rated_at AS DATE) AS day, rating >= 4.5 AS up
    FROM reviews
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating) AND (rating >= 4.5 OR rating <= 1)
), links AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS other_id
    FROM pushes a JOIN pushes b USING (movie_id, day, up)
    WHERE a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id HAVING count(DISTINCT movie_id) >= 3
), reached AS (
    SELECT user_id, user_id AS origin FROM links
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (user_id)
)
SELECT user_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
