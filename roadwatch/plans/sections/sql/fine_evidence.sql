-- uses: complete_reports, section_speed_fines
WITH points AS (
  SELECT DISTINCT vid, xway, dir, time_s, pos, seg
  FROM complete_reports WHERE seg BETWEEN 52 AND 56
)
SELECT time1, time2, vid, xway, dir, avg_spd, count(*) AS n_points,
       string_agg(concat_ws(':', time_s, pos, seg), ';' ORDER BY time_s, pos, seg) AS trail
FROM section_speed_fines JOIN points USING (vid, xway, dir)
WHERE time_s BETWEEN time1 AND time2 GROUP BY ALL
