WITH ranked AS (
    SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month_start, movie_id, count(*) AS review_count,
           row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, movie_id) AS place
    FROM reviews WHERE rated_at IS NOT NULL GROUP BY month_start, movie_id
)
SELECT r.month_start, CAST(r.place AS INT) AS place, r.movie_id, coalesce(title, '') AS title, r.review_count,
       p.place AS previous_place, coalesce(p.review_count, 0) AS previous_count
FROM ranked r
LEFT JOIN ranked p ON p.movie_id = r.movie_id AND p.month_start = r.month_start - INTERVAL 1 MONTH
LEFT JOIN {{titles}} t ON t.movie_id = r.movie_id
WHERE r.place <= 10
