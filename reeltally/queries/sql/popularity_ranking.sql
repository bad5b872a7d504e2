SELECT movie_id, row_number() OVER (ORDER BY review_count, movie_id) AS place, review_count, title
FROM {{popularity}}
