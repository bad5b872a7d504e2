SELECT 'rating' AS report, row_number() OVER (ORDER BY avg_rating, movie_id) AS place,
       {{printed_title}} AS title, avg_rating, review_count
FROM {{top_rated}}
UNION ALL
SELECT 'count', row_number() OVER (ORDER BY review_count, movie_id), {{printed_title}}, NULL, review_count
FROM {{popularity}}
