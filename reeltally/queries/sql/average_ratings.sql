SELECT * FROM {{means}}
