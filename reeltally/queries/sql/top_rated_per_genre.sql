SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS INT) AS place,
       movie_id, title, avg_rating, review_count
FROM {{top_rated}} JOIN {{genres}} USING (movie_id)
QUALIFY place <= 10
