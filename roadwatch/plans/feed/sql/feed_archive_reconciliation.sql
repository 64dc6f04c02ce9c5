-- uses: feed_ingest
SELECT min(line_id) AS first_line_id, time_s, vid, spd, xway, lane, dir, seg, pos,
       count(DISTINCT line_id) AS n_lines, count(DISTINCT report_id) AS n_archived
FROM feed_ingest LEFT JOIN position_reports USING (time_s, vid, spd, xway, lane, dir, seg, pos)
GROUP BY ALL HAVING n_lines <> n_archived
