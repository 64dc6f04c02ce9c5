-- uses: complete_reports
WITH marked AS (
  SELECT *, row_number() OVER vehicle AS i,
         count(*) OVER frame = 4 AND min(pos) OVER frame = max(pos) OVER frame AS is_alert,
         xway = lag(xway) OVER vehicle AND time_s::BIGINT - lag(time_s) OVER vehicle <= 180
           AND abs(pos::HUGEINT - lag(pos) OVER vehicle) <= 20 AS continues
  FROM complete_reports WHERE spd = 0
  WINDOW vehicle AS (PARTITION BY vid, dir ORDER BY time_s, pos, xway, seg),
         frame AS (vehicle ROWS 3 PRECEDING)
), numbered AS (
  SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vid, dir ORDER BY i) AS run
  FROM marked
)
SELECT min(time_s) AS time1, max(time_s) AS time2, vid, xway, dir,
       min(pos) AS min_pos, max(pos) AS max_pos, count(*) AS n_reports
FROM numbered GROUP BY vid, xway, dir, run HAVING n_reports >= 4 AND NOT bool_or(is_alert)
