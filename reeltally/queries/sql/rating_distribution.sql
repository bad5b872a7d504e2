SELECT movie_id, count(*) AS rating_count, median(rating) AS median_rating, stddev_pop(rating) AS stddev_rating,
       count(*) FILTER (ceil(rating) = 1) AS stars_1,
       count(*) FILTER (ceil(rating) = 2) AS stars_2,
       count(*) FILTER (ceil(rating) = 3) AS stars_3,
       count(*) FILTER (ceil(rating) = 4) AS stars_4,
       count(*) FILTER (ceil(rating) = 5) AS stars_5,
       count(*) FILTER (rating <= 0 OR rating > 5) AS off_scale
FROM reviews
WHERE isfinite(rating)
GROUP BY movie_id
