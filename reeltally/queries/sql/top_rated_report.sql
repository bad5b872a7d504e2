WITH averaged AS (
    SELECT movie_id, coalesce(any_value(t.title), '') AS title, sum(rating) / count(*) AS avg_rating,
           count(*) AS review_count
    FROM {{parsed_review_lines}} LEFT JOIN {{delivered_titles}} t USING (movie_id)
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
)
SELECT movie_id, row_number() OVER (ORDER BY avg_rating, movie_id) AS place, title, avg_rating, review_count,
       {{printed_title}} || chr(9) || {{printed_mean}} || chr(9) || review_count AS line
FROM averaged
WHERE review_count > 10 AND avg_rating > 4.0 AND NOT isnan(avg_rating)
