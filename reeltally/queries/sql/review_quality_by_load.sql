WITH numbered AS (
    SELECT *, loaded_on - CAST(rated_at AS DATE) AS delay, movie_id IN (SELECT movie_id FROM movies) AS known,
           row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at ORDER BY loaded_on) AS arrival
    FROM reviews
)
SELECT loaded_on, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL) AS no_user,
       count(*) FILTER (rating IS NULL) AS no_rating,
       count(*) FILTER (rated_at IS NULL) AS no_time,
       count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5) AS odd_rating,
       count(*) FILTER (NOT known) AS unknown_movie,
       count(*) FILTER (delay > 7) AS late_rows,
       count(*) FILTER (delay < 0) AS future_rows,
       count(*) FILTER (arrival > 1) AS repeated_rows
FROM numbered
GROUP BY loaded_on
