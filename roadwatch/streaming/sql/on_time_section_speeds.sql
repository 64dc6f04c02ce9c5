-- uses: clocked_reports
WITH gaps AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS gap
  FROM clocked_reports WHERE behind_s IS NULL OR behind_s < 180
), sessions AS (
  SELECT *, count(*) FILTER (gap > 180)
              OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS session_no
  FROM gaps
)
SELECT min(time_s) AS time1, max(time_s) AS time2, vid, xway, dir,
       (max(pos)::HUGEINT - min(pos))::DOUBLE / (max(time_s)::BIGINT - min(time_s))
         * 2.23694::DOUBLE AS avg_spd
FROM sessions GROUP BY vid, xway, dir, session_no HAVING count(DISTINCT seg) = 5
