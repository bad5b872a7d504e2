WITH totals AS (
    SELECT movie_id, count(*) AS reviews, count(rating) AS ratings, sum(rating) AS stars
    FROM reviews GROUP BY movie_id
)
SELECT movie_id, coalesce(t.title, '') AS title, t.title IS NOT NULL AS in_catalog,
       coalesce(reviews, 0) AS review_count, coalesce(ratings, 0) AS rated_count,
       coalesce(stars, 0) AS rating_sum, stars / ratings AS avg_rating
FROM totals FULL JOIN {{titles}} t USING (movie_id)
