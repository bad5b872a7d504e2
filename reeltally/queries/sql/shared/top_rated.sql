SELECT movie_id, coalesce(title, '') AS title, avg_rating, review_count
FROM {{means}} LEFT JOIN {{titles}} USING (movie_id)
WHERE review_count > 10 AND avg_rating > 4.0 AND NOT isnan(avg_rating)
