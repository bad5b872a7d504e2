SELECT file_name, line_no, line, len(fields) AS field_count,
       CASE WHEN len(fields) >= 2 AND regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(fields[1] AS BIGINT) END AS movie_id,
       CASE WHEN len(fields) = 2 THEN fields[2]
            WHEN len(fields) > 2 THEN array_to_string(fields[2:-2], ',') END AS raw_title,
       regexp_replace(regexp_replace(raw_title, '^"', ''), '"$', '') AS title,
       CASE WHEN len(fields) > 2 THEN fields[-1] END AS genres
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM movie_lines)
WHERE line_no <> 1 AND file_name[1] NOT IN ('_', '.')
