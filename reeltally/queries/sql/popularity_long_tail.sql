SELECT movie_id, review_count, rank() OVER (ORDER BY review_count DESC) AS popularity_rank,
       review_count / sum(review_count) OVER () AS review_share,
       sum(review_count) OVER (ORDER BY review_count DESC) / sum(review_count) OVER () AS cumulative_share
FROM {{counts}}
