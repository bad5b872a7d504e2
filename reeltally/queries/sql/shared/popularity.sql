SELECT movie_id, review_count, coalesce(title, '') AS title
FROM {{counts}} LEFT JOIN {{titles}} USING (movie_id)
