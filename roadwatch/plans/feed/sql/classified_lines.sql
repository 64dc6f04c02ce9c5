WITH split AS (
  SELECT line_id, file_id, delivery_no, coalesce(line, '') AS text,
         regexp_split_to_array(
           regexp_replace(text, '([,;][[:space:]]*)+$', ''), '[,;][[:space:]]*') AS fields
  FROM feed_lines
)
SELECT *,
       CASE WHEN len(fields) <> 8 THEN 'Invalid record'
            WHEN len([f FOR f IN fields IF regexp_full_match(f, '[+-]?[0-9]+')]) < 8
              OR list_count([try_cast(f AS INT) FOR f IN fields[1:7]]) < 7
              OR try_cast(fields[8] AS BIGINT) IS NULL THEN 'Invalid field' END AS reason
FROM split
