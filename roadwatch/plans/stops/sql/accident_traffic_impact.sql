-- uses: complete_reports, stop_episodes
SELECT time1, time2, s.vid, s.xway, s.seg, s.dir, s.pos,
       avg(spd) FILTER (time_s < time1) AS spd_before,
       avg(spd) FILTER (time_s >= time1) AS spd_during,
       count(DISTINCT r.vid) FILTER (time_s >= time1) AS n_vehicles
FROM stop_episodes s LEFT JOIN complete_reports r
  ON r.xway = s.xway AND r.dir = s.dir AND r.vid <> s.vid
 AND (s.seg::HUGEINT - r.seg) * (1 - 2 * s.dir::BIGINT) BETWEEN 0 AND 2
 AND time_s BETWEEN time1::BIGINT - 600 AND time2
WHERE s.dir IN (0, 1) GROUP BY ALL
