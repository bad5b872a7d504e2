SELECT *, {{printed_mean}} AS avg_text FROM {{means}}
