SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY shared_users DESC, other_movie_id) AS INT) AS place,
       other_movie_id, shared_users, shared_users / audience AS audience_share
FROM {{audience_pairs}}
QUALIFY place <= 10
