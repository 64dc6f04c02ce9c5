-- uses: complete_reports, stop_episodes
SELECT s.vid, s.dir, time1, s.pos, time2, s.xway, s.seg, raised_s, min(time_s) AS cleared_s
FROM stop_episodes s LEFT JOIN complete_reports r
  ON r.vid = s.vid AND spd > 0 AND time_s > time2 AND r.pos <> s.pos
GROUP BY ALL
