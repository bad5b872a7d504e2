WITH dated AS (
    SELECT movie_id, nullif(regexp_extract(title, '\(([0-9]{3})[0-9]\) *$', 1), '') || '0' AS decade
    FROM {{popularity}}
), decades AS (
    SELECT movie_id, coalesce(decade, 'NONE') AS decade FROM dated UNION ALL SELECT movie_id, 'ALL' FROM dated
), kinds AS (
    SELECT movie_id, coalesce(genre, 'NONE') AS genre FROM dated LEFT JOIN {{genres}} USING (movie_id)
    UNION ALL SELECT movie_id, 'ALL' FROM dated
)
SELECT genre, decade, count(DISTINCT movie_id) AS movie_count, count(*) AS review_count,
       avg(rating) FILTER (isfinite(rating)) AS avg_rating
FROM reviews JOIN kinds USING (movie_id) JOIN decades USING (movie_id)
GROUP BY genre, decade
