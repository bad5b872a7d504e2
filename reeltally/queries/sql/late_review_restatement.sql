WITH dated AS (
    SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month_start, movie_id,
           loaded_on <= month_start + INTERVAL 1 MONTH AS in_time,
           CASE WHEN isfinite(rating) THEN rating END AS stars
    FROM reviews WHERE rated_at IS NOT NULL
)
SELECT month_start, movie_id, count(*) FILTER (in_time) AS closed_count, count(*) AS final_count,
       avg(stars) FILTER (in_time) AS closed_avg, avg(stars) AS final_avg
FROM dated
GROUP BY month_start, movie_id
HAVING NOT bool_and(in_time)
