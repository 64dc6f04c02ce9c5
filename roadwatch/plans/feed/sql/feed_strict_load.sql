-- uses: classified_lines
SELECT file_id, count(*) AS n_lines, count(reason) = 0 AS accepted,
       if(accepted, n_lines, 0) AS n_loaded,
       min(line_id) FILTER (reason IS NOT NULL) AS bad_line_id,
       arg_min(reason || ': ' || text, line_id) FILTER (reason IS NOT NULL) AS message
FROM classified_lines GROUP BY file_id
