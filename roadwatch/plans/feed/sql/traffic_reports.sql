-- uses: feed_ingest
WITH gaps AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS gap
  FROM feed_ingest WHERE seg BETWEEN 52 AND 56
), sessions AS (
  SELECT *, count(*) FILTER (gap > 180)
              OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS session_no
  FROM gaps
)
SELECT 'speedfines' AS report, time_s AS time1, NULL::INT AS time2, vid, xway, seg, dir, spd,
       NULL::DOUBLE AS avg_spd, NULL::BIGINT AS pos
FROM feed_ingest WHERE spd > 90
UNION ALL
SELECT 'avgspeedfines', min(time_s), max(time_s), vid, xway, NULL, dir, NULL,
       (max(pos)::HUGEINT - min(pos))::DOUBLE / (max(time_s)::BIGINT - min(time_s))
         * 2.23694::DOUBLE,
       NULL
FROM sessions GROUP BY vid, xway, dir, session_no HAVING count(DISTINCT seg) = 5
UNION ALL
SELECT 'accidents', min(time_s) OVER frame, time_s, vid, xway, seg, dir, NULL, NULL, pos
FROM feed_ingest WHERE spd = 0
WINDOW frame AS (PARTITION BY vid, dir ORDER BY time_s, pos, xway, seg ROWS 3 PRECEDING)
QUALIFY count(*) OVER frame = 4 AND min(pos) OVER frame = max(pos) OVER frame
