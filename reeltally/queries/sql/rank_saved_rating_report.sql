SELECT row_number() OVER (ORDER BY avg_rating, title, review_count) AS place, title, avg_rating, review_count,
       {{printed_title}} || chr(9) || {{printed_mean}} || chr(9) || review_count AS line
FROM {{saved_ratings}}
