SELECT movie_id, s.title AS old_title, coalesce(d.title, s.title) AS title,
       CASE WHEN s.title IS NULL THEN 'inserted' WHEN d.title IS NULL THEN 'kept'
            WHEN s.title = d.title THEN 'unchanged' ELSE 'updated' END AS outcome
FROM {{titles}} s FULL JOIN {{delivered_titles}} d USING (movie_id)
