SELECT file_name, line_no, line, raw_title AS title FROM {{parsed_movie_lines}}
