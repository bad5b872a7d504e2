SELECT movie_id, row_number() OVER (ORDER BY avg_rating, movie_id) AS place, title, avg_rating, review_count
FROM {{top_rated}}
