SELECT movie_id, avg_rating, review_count FROM {{top_rated}}
