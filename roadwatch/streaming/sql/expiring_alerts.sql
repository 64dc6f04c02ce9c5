-- uses: complete_reports
WITH frames AS (
  SELECT *, list_sort(list(time_s::BIGINT) OVER frame) AS t, list(pos) OVER frame AS positions
  FROM complete_reports WHERE spd = 0
  WINDOW frame AS (PARTITION BY vid, dir ORDER BY time_s, pos, xway, seg ROWS 3 PRECEDING)
)
SELECT t[1]::INT AS time1, time_s AS time2, vid, xway, seg, dir, pos FROM frames
WHERE len(t) = 4 AND list_unique(positions) = 1
  AND greatest(t[2] - t[1], t[3] - t[2], t[4] - t[3]) <= 180
