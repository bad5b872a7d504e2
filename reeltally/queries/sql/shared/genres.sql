SELECT DISTINCT movie_id, lower(trim(piece, ' ')) AS genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
WHERE trim(piece, ' ') <> ''
