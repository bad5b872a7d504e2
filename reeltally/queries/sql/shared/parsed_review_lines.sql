SELECT file_name, line_no, line, len(fields) AS field_count,
       CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(fields[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(fields[2], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(fields[2] AS BIGINT) END AS movie_id,
       CASE WHEN regexp_full_match(fields[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(fields[3] AS DOUBLE)
            WHEN regexp_full_match(fields[3], ' *[+-]?NaN *') THEN 'NaN'::DOUBLE END AS rating,
       CASE WHEN regexp_full_match(fields[4], '[0-9]{1,10}')
            THEN make_timestamp(TRY_CAST(fields[4] AS BIGINT) * 1000000) END AS rated_at
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM review_lines)
WHERE line_no <> 1 AND file_name[1] NOT IN ('_', '.')
