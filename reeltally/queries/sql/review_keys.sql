SELECT file_name, line_no, movie_id FROM {{parsed_review_lines}} WHERE movie_id IS NOT NULL
