-- uses: classified_lines
SELECT line_id, delivery_no, fields[1]::INT AS time_s, fields[2]::BIGINT AS vid,
       fields[3]::INT AS spd, fields[4]::BIGINT AS xway, fields[5]::INT AS lane,
       fields[6]::INT AS dir, fields[7]::INT AS seg, fields[8]::BIGINT AS pos
FROM classified_lines WHERE reason IS NULL
