WITH parts AS (
    SELECT movie_id, rating_sum AS stars, review_count AS ratings, review_count AS archived
    FROM archived_totals WHERE rating_sum IS NOT NULL
    UNION ALL
    SELECT movie_id, rating, 1, 0 FROM reviews WHERE rating IS NOT NULL
), pooled AS (
    SELECT movie_id, sum(stars) / sum(ratings) AS avg_rating, CAST(sum(ratings) AS BIGINT) AS review_count,
           CAST(sum(archived) AS BIGINT) AS archived_count
    FROM parts GROUP BY movie_id
)
SELECT movie_id, row_number() OVER (ORDER BY avg_rating, movie_id) AS place, coalesce(title, '') AS title,
       avg_rating, review_count, archived_count
FROM pooled LEFT JOIN {{titles}} USING (movie_id)
WHERE review_count > 10 AND avg_rating > 4.0 AND NOT isnan(avg_rating)
