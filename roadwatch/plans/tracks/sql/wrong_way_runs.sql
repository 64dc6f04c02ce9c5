-- uses: complete_reports
WITH steps AS (
  SELECT *, lag(time_s) OVER track AS from_s,
         (lag(pos) OVER track - pos::HUGEINT) * (1 - 2 * dir) AS lost_m,
         coalesce(time_s::BIGINT - from_s BETWEEN 20 AND 40 AND lost_m BETWEEN 50 AND 3600, false)
           AS is_backward
  FROM (SELECT DISTINCT vid, xway, dir, time_s, pos FROM complete_reports WHERE dir IN (0, 1))
  WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time_s, pos)
), numbered AS (
  SELECT *, count(*) FILTER (NOT is_backward)
              OVER (PARTITION BY vid, xway, dir ORDER BY time_s, pos) AS run
  FROM steps
)
SELECT vid, xway, dir, min(from_s) AS time1, max(time_s) AS time2, count(*) AS n_steps,
       sum(lost_m)::BIGINT AS distance_m
FROM numbered WHERE is_backward GROUP BY vid, xway, dir, run HAVING n_steps >= 3
