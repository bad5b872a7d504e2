SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_users, corr(a.vote, b.vote) AS correlation
FROM {{votes}} a JOIN {{votes}} b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id
HAVING shared_users > 10 AND correlation > 0.5 AND min(a.vote) < max(a.vote) AND min(b.vote) < max(b.vote)
