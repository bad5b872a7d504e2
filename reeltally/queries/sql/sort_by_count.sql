SELECT *, row_number() OVER (ORDER BY review_count, movie_id) AS place FROM {{counts}}
