-- uses: complete_reports
WITH marked AS (
  SELECT *, time_s::BIGINT
              - lag(time_s) OVER (PARTITION BY section_id, vid, dir ORDER BY time_s) AS gap
  FROM complete_reports JOIN control_sections USING (xway)
  WHERE seg BETWEEN first_seg AND last_seg
), numbered AS (
  SELECT *, count(*) FILTER (gap > 180)
              OVER (PARTITION BY section_id, vid, dir ORDER BY time_s) AS session_no
  FROM marked
), traversals AS (
  SELECT section_id, min(time_s) AS time1, max(time_s) AS time2, vid, xway, dir,
         (max(pos)::HUGEINT - min(pos))::DOUBLE / (max(time_s)::BIGINT - min(time_s))
           * 2.23694::DOUBLE AS avg_spd,
         limit_mph
  FROM numbered GROUP BY section_id, first_seg, last_seg, limit_mph, vid, xway, dir, session_no
  HAVING count(DISTINCT seg) = last_seg::BIGINT - first_seg + 1
)
SELECT * FROM traversals WHERE time2 > time1 AND avg_spd > limit_mph
