SELECT row_number() OVER (ORDER BY review_count, title) AS place, review_count, title,
       review_count || chr(9) || {{printed_title}} AS line
FROM {{saved_counts}}
