WITH latest AS (
    SELECT movie_id, rating FROM reviews
    WHERE rating IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
), voted AS (
    SELECT movie_id, count(*) AS votes, avg(rating) AS vote_avg FROM latest GROUP BY movie_id
)
SELECT * FROM (
    SELECT movie_id, coalesce(title, '') AS title, coalesce(votes, 0) AS vote_count, vote_avg,
           coalesce(votes > 10 AND vote_avg > 4.0 AND NOT isnan(vote_avg), false) AS by_votes,
           movie_id IN (SELECT movie_id FROM {{top_rated}}) AS by_rows
    FROM {{counts}} LEFT JOIN voted USING (movie_id) LEFT JOIN {{titles}} USING (movie_id)
)
WHERE by_votes OR by_rows
