WITH scored AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
           (sum(rating) + 10 * (SELECT avg(rating) FROM reviews WHERE isfinite(rating))) / (count(*) + 10)
               AS weighted_rating
    FROM reviews WHERE isfinite(rating) GROUP BY movie_id
)
SELECT movie_id, row_number() OVER (ORDER BY weighted_rating DESC, movie_id) AS place,
       coalesce(title, '') AS title, rating_count, avg_rating, weighted_rating
FROM scored LEFT JOIN {{titles}} USING (movie_id)
