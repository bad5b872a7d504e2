WITH counted AS (
    SELECT movie_id, count(*) AS review_count, coalesce(any_value(t.title), '') AS title
    FROM {{parsed_review_lines}} LEFT JOIN {{delivered_titles}} t USING (movie_id)
    WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT movie_id, row_number() OVER (ORDER BY review_count, movie_id) AS place, review_count, title,
       review_count || chr(9) || {{printed_title}} AS line
FROM counted
