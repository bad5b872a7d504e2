SELECT review_count || chr(9) || {{printed_title}} AS line FROM {{popularity}}
