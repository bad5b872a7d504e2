SELECT movie_id, count(*) AS review_count, count(rating) AS rated_count,
       coalesce(sum(rating), 0) AS rating_sum
FROM reviews
GROUP BY movie_id
