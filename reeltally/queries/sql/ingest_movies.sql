SELECT file_name, movie_id, title, genres FROM {{parsed_movie_lines}} WHERE movie_id IS NOT NULL
