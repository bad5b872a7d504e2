SELECT movie_id, CAST(sum(a.review_count) AS BIGINT) AS review_count,
       CAST(coalesce(sum(a.review_count) FILTER (a.rating_sum IS NOT NULL), 0) AS BIGINT) AS rated_count,
       coalesce(sum(a.rating_sum), 0) AS rating_sum,
       sum(a.rating_sum) / nullif(rated_count, 0) AS avg_rating
FROM archived_totals a
GROUP BY movie_id
