WITH RECURSIVE cast_votes AS MATERIALIZED {{votes}}, scores AS (
    SELECT 1 AS step, movie_id, avg(vote) AS score FROM cast_votes GROUP BY movie_id
    UNION ALL
    SELECT step + 1, movie_id, sum(weight * vote) / sum(weight)
    FROM cast_votes JOIN (
        SELECT step, user_id, 1 / (0.25 + avg(pow(vote - score, 2))) AS weight
        FROM cast_votes JOIN scores USING (movie_id) WHERE step < 10 GROUP BY step, user_id
    ) USING (user_id)
    GROUP BY step, movie_id
)
SELECT movie_id, count(*) AS vote_count, avg(vote) AS vote_avg, any_value(score) AS score
FROM cast_votes JOIN scores USING (movie_id)
WHERE step = 10
GROUP BY movie_id
