WITH standings AS (
    SELECT DISTINCT movie_id, CAST(rated_at AS DATE) AS day, count(rating) OVER so_far AS ratings,
           sum(rating) OVER so_far / count(rating) OVER so_far AS mean
    FROM reviews WHERE rated_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY CAST(rated_at AS DATE))
), states AS (
    SELECT *, ratings > 10 AND mean > 4.0 AND NOT isnan(mean) AS listed FROM standings
), ends AS (
    SELECT *, min(day) FILTER (NOT listed) OVER (PARTITION BY movie_id ORDER BY day DESC) AS listed_until
    FROM states
)
SELECT movie_id, min(day) AS listed_from, listed_until, arg_min(ratings, day) AS entry_count,
       arg_min(mean, day) AS entry_avg
FROM ends
WHERE listed
GROUP BY movie_id, listed_until
