SELECT 'movies' AS folder, movie_id, title, CAST(NULL AS DOUBLE) AS rating
FROM {{parsed_movie_lines}}
WHERE movie_id IS NOT NULL
UNION ALL
SELECT 'reviews', movie_id, NULL, rating
FROM {{parsed_review_lines}}
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
