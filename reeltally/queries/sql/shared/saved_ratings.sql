SELECT fields[1] AS title, TRY_CAST(fields[2] AS DOUBLE) AS avg_rating,
       TRY_CAST(fields[3] AS BIGINT) AS review_count
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM rating_report_lines)
WHERE file_name[1] NOT IN ('_', '.')
  AND regexp_full_match(fields[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
  AND regexp_full_match(fields[3], ' *[+-]?[0-9]+ *')
  AND isfinite(avg_rating) AND review_count IS NOT NULL
