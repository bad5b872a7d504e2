SELECT * FROM {{top_rated}}
