SELECT *, row_number() OVER (ORDER BY avg_rating NULLS FIRST, movie_id) AS place FROM {{means}}
