SELECT file_name, user_id, movie_id, rating, rated_at FROM {{parsed_review_lines}} WHERE movie_id IS NOT NULL
