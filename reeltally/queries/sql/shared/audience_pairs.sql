WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM {{audiences}})
SELECT a.movie_id, b.movie_id AS other_movie_id, a.audience, b.audience AS other_audience,
       count(*) AS shared_users
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY ALL
HAVING count(*) > 10
