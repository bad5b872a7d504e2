WITH RECURSIVE links AS MATERIALIZED (
    SELECT movie_id, other_movie_id FROM {{audience_pairs}}
    WHERE 5 * shared_users >= audience + other_audience - shared_users
), reached AS (
    SELECT movie_id, movie_id AS origin FROM links
    UNION
    SELECT other_movie_id, origin FROM reached JOIN links USING (movie_id)
)
SELECT movie_id, min(origin) AS cluster_id, count(*) AS cluster_size, link_count
FROM reached JOIN (SELECT movie_id, count(*) AS link_count FROM links GROUP BY movie_id) USING (movie_id)
GROUP BY movie_id, link_count
