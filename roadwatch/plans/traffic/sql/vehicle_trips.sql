-- uses: complete_reports
WITH steps AS (
  SELECT *, row_number() OVER vehicle AS i, time_s::BIGINT - lag(time_s) OVER vehicle AS gap,
         if(xway = lag(xway) OVER vehicle AND gap <= 180,
            try_cast(abs(pos::HUGEINT - lag(pos) OVER vehicle) AS BIGINT), 0) AS metres
  FROM complete_reports WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, pos, xway, seg)
), numbered AS (
  SELECT *, count(*) FILTER (gap > 180) OVER (PARTITION BY vid ORDER BY i) AS trip_no FROM steps
)
SELECT vid, min(time_s) AS time1, max(time_s) AS time2,
       arg_min(xway, i) AS from_xway, arg_min(seg, i) AS from_seg,
       arg_max(xway, i) AS to_xway, arg_max(seg, i) AS to_seg, count(*) AS n_reports,
       try_cast(sum(metres) AS BIGINT) AS distance_m, max(spd) AS max_spd
FROM numbered GROUP BY vid, trip_no
