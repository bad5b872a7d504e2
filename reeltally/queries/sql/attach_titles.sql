SELECT movie_id, coalesce(review_count, 0) AS review_count, coalesce(t.title, '') AS title,
       t.title IS NOT NULL AS in_catalog
FROM {{counts}} FULL JOIN {{titles}} t USING (movie_id)
