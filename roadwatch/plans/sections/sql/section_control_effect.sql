-- uses: distinct_reports, section_speeds
WITH means AS (
  SELECT vid, xway, dir, time1, avg(spd) FILTER (time_s < time1) AS earlier,
         avg(spd) FILTER (time_s BETWEEN time1 AND time2 AND seg BETWEEN 52 AND 56) AS inside,
         avg(spd) FILTER (time_s > time2) AS later
  FROM section_speeds JOIN distinct_reports USING (vid, xway, dir)
  WHERE time2 > time1 AND time_s BETWEEN time1::BIGINT - 180 AND time2::BIGINT + 180
  GROUP BY ALL
)
SELECT xway, dir, count(*) AS n_traversals,
       avg(earlier) AS spd_before, avg(inside) AS spd_inside, avg(later) AS spd_after,
       count(*) FILTER (earlier > 60) AS n_fast,
       count(*) FILTER (earlier > 60 AND inside <= 60) AS n_slowed,
       count(*) FILTER (earlier > 60 AND inside <= 60 AND later > 60) AS n_rebounds
FROM means WHERE earlier IS NOT NULL AND later IS NOT NULL GROUP BY ALL
