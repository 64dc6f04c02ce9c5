-- uses: archive_merge_corrections
WITH both_sides AS (
  SELECT DISTINCT false AS is_new, report_id, time_s, vid, spd, xway, lane, dir, seg, pos
  FROM position_reports
  UNION ALL
  SELECT true, report_id, time_s, vid, spd, xway, lane, dir, seg, pos FROM archive_merge_corrections
), reports AS (
  SELECT * FROM both_sides WHERE COLUMNS(*) IS NOT NULL
), gaps AS (
  SELECT *, time_s::BIGINT
              - lag(time_s) OVER (PARTITION BY is_new, vid, xway, dir ORDER BY time_s) AS gap
  FROM reports WHERE seg BETWEEN 52 AND 56
), sessions AS (
  SELECT *, count(*) FILTER (gap > 180)
              OVER (PARTITION BY is_new, vid, xway, dir ORDER BY time_s) AS session_no
  FROM gaps
), findings AS (
  SELECT is_new, 'speed' AS kind, vid, xway, dir, time_s AS time1, time_s AS time2
  FROM reports WHERE spd > 90
  UNION ALL
  SELECT is_new, 'section', vid, xway, dir, min(time_s), max(time_s)
  FROM sessions GROUP BY is_new, vid, xway, dir, session_no
  HAVING count(DISTINCT seg) = 5 AND max(time_s) > min(time_s)
     AND (max(pos)::HUGEINT - min(pos))::DOUBLE / (max(time_s)::BIGINT - min(time_s))
           * 2.23694::DOUBLE > 60
  UNION ALL
  SELECT is_new, 'accident', vid, xway, dir, min(time_s) OVER frame, time_s
  FROM reports WHERE spd = 0
  WINDOW frame AS (PARTITION BY is_new, vid, dir ORDER BY time_s, pos, xway, seg ROWS 3 PRECEDING)
  QUALIFY count(*) OVER frame = 4 AND min(pos) OVER frame = max(pos) OVER frame
)
SELECT kind, vid, xway, dir, time1, time2,
       count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after
FROM findings GROUP BY ALL HAVING n_before <> n_after
