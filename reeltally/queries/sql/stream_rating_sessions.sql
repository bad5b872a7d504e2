WITH gaps AS (
    SELECT user_id, movie_id, rated_at,
           rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTE AS opens
    FROM reviews WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM gaps
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS review_count,
       count(DISTINCT movie_id) AS movie_count
FROM numbered
GROUP BY user_id, sitting
