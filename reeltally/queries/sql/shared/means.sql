SELECT movie_id, sum(rating) / count(rating) AS avg_rating, count(rating) AS review_count
FROM reviews
GROUP BY movie_id
