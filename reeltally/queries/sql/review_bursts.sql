WITH dated AS (
    SELECT movie_id, CAST(rated_at AS DATE) AS rated_on, CASE WHEN isfinite(rating) THEN rating END AS stars
    FROM reviews WHERE rated_at IS NOT NULL
), busy AS (
    SELECT movie_id, rated_on, count(*) AS review_count, avg(stars) AS avg_rating
    FROM dated GROUP BY ALL HAVING count(*) > 10
)
SELECT b.movie_id, b.rated_on, review_count, count(p.movie_id) AS prior_count, avg_rating,
       avg(p.stars) AS prior_avg
FROM busy b LEFT JOIN dated p ON p.movie_id = b.movie_id AND b.rated_on - p.rated_on BETWEEN 1 AND 28
GROUP BY b.movie_id, b.rated_on, review_count, avg_rating
HAVING 28 * review_count > 5 * prior_count
