WITH standings AS (
    SELECT DISTINCT movie_id, loaded_on, count(rating) OVER so_far AS review_count,
           sum(rating) OVER so_far / count(rating) OVER so_far AS avg_rating
    FROM reviews
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY loaded_on)
), states AS (
    SELECT *, review_count > 10 AND avg_rating > 4.0 AND NOT isnan(avg_rating) AS listed FROM standings
)
SELECT movie_id, loaded_on, CASE WHEN listed THEN 'entered' ELSE 'left' END AS alert, review_count, avg_rating
FROM states
QUALIFY listed <> lag(listed, 1, false) OVER (PARTITION BY movie_id ORDER BY loaded_on)
