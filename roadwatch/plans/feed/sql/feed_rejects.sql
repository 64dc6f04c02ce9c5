-- uses: classified_lines
SELECT line_id, file_id, reason, reason || ': ' || text AS message
FROM classified_lines WHERE reason IS NOT NULL
