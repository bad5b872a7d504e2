SELECT {{printed_title}} || chr(9) || {{printed_mean}} || chr(9) || review_count AS line FROM {{top_rated}}
