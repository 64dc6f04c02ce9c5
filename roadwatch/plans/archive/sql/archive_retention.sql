-- uses: distinct_reports, section_speed_fines, stop_episodes
WITH evidence AS (
  SELECT report_id, CASE
    WHEN spd > 90 THEN 'speed'
    WHEN seg BETWEEN 52 AND 56 AND EXISTS (
      FROM section_speed_fines f
      WHERE (f.vid, f.xway, f.dir) = (r.vid, r.xway, r.dir) AND time_s BETWEEN time1 AND time2
    ) THEN 'section'
    WHEN spd = 0 AND EXISTS (
      FROM stop_episodes s
      WHERE (s.vid, s.dir, s.pos) = (r.vid, r.dir, r.pos) AND time_s BETWEEN time1 AND time2
    ) THEN 'accident' END AS proves
  FROM distinct_reports r
)
SELECT report_id, time_s, vid, spd, xway, lane, dir, seg, pos, received_s, count(*) AS n_rows,
       coalesce(proves, 'recent') AS reason
FROM position_reports LEFT JOIN evidence USING (report_id)
WHERE proves IS NOT NULL OR received_s >= (SELECT max(received_s) - 3600 FROM position_reports)
GROUP BY ALL
