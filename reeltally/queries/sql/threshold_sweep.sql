SELECT count_above, CAST(avg_above AS DOUBLE) AS avg_above, count(movie_id) AS movie_count,
       CAST(coalesce(sum(m.review_count), 0) AS BIGINT) AS review_count
FROM (SELECT count_above, unnest([3.0, 3.5, 4.0, 4.5]) AS avg_above
      FROM (SELECT unnest([0, 5, 10, 25, 50, 100]) AS count_above)) grid
LEFT JOIN {{means}} m ON m.review_count > count_above AND avg_rating > avg_above AND NOT isnan(avg_rating)
GROUP BY count_above, grid.avg_above
