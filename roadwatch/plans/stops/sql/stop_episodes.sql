-- uses: complete_reports
WITH counted AS (
  SELECT *, row_number() OVER (PARTITION BY vid, dir ORDER BY time_s, pos, xway, seg) AS i
  FROM complete_reports WHERE spd = 0
), runs AS (
  SELECT *, i - row_number() OVER (PARTITION BY vid, dir, pos ORDER BY i) AS run FROM counted
)
SELECT min(time_s) AS time1, max(time_s) AS time2, vid, arg_max(xway, i) AS xway,
       arg_max(seg, i) AS seg, dir, pos, list(time_s ORDER BY i)[4] AS raised_s,
       count(*) AS n_reports
FROM runs GROUP BY vid, dir, pos, run HAVING count(*) >= 4
