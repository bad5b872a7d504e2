WITH purged AS (
    SELECT user_id FROM reviews WHERE user_id IS NOT NULL
    GROUP BY user_id, movie_id HAVING count(DISTINCT rated_at) > 10
)
SELECT movie_id, count(*) FILTER (gone) AS removed_count, count(*) FILTER (NOT gone) AS review_count,
       count(rating) FILTER (NOT gone) AS rated_count, coalesce(sum(rating) FILTER (NOT gone), 0) AS rating_sum
FROM (SELECT *, coalesce(user_id IN (SELECT user_id FROM purged), false) AS gone FROM reviews)
GROUP BY movie_id
