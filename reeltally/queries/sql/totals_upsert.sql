WITH parts AS (
    SELECT movie_id, review_count AS reviews, rating_sum AS stars FROM archived_totals
    UNION ALL
    SELECT movie_id, 1, rating FROM {{parsed_review_lines}} WHERE movie_id IS NOT NULL
)
SELECT movie_id, CAST(sum(reviews) AS BIGINT) AS review_count,
       CAST(coalesce(sum(reviews) FILTER (stars IS NOT NULL), 0) AS BIGINT) AS rated_count,
       coalesce(sum(stars), 0) AS rating_sum
FROM parts
GROUP BY movie_id
