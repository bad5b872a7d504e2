SELECT * FROM {{saved_ratings}}
