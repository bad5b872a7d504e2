SELECT review_count, title FROM {{saved_counts}}
