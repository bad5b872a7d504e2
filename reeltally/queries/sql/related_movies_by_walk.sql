WITH RECURSIVE links AS MATERIALIZED {{audiences}}, linked AS (
    SELECT movie_id, count(*) AS users, movie_id IN (SELECT movie_id FROM {{top_rated}}) AS top_rated
    FROM links GROUP BY movie_id
), nodes AS MATERIALIZED (
    SELECT *, CASE WHEN top_rated THEN 1 / count(*) FILTER (top_rated) OVER () ELSE 0 END AS start_score
    FROM linked
), scores AS (
    SELECT 0 AS step, movie_id, start_score AS score FROM nodes
    UNION ALL
    SELECT step + 1, movie_id, 0.85 * sum(passed_on) + 0.15 * any_value(start_score)
    FROM links JOIN nodes USING (movie_id) JOIN (
        SELECT step, user_id, sum(score / users) / count(*) AS passed_on
        FROM links JOIN scores USING (movie_id) JOIN nodes USING (movie_id)
        WHERE step < 10 GROUP BY step, user_id
    ) USING (user_id)
    GROUP BY step, movie_id
)
SELECT movie_id, top_rated, score FROM scores JOIN nodes USING (movie_id) WHERE step = 10
