WITH keyed AS (
    SELECT movie_id, trim(regexp_replace(lower(title), '[ \t]+', ' ', 'g'), ' ') AS title_key,
           coalesce(review_count, 0) AS review_count
    FROM {{titles}} LEFT JOIN {{counts}} USING (movie_id)
)
SELECT movie_id, title_key, count(*) OVER alike AS group_size, review_count,
       CAST(sum(review_count) OVER alike AS BIGINT) AS pooled_count
FROM keyed
WHERE title_key <> ''
WINDOW alike AS (PARTITION BY title_key)
QUALIFY group_size >= 2
