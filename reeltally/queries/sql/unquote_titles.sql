SELECT file_name, line_no, line, title FROM {{parsed_movie_lines}}
