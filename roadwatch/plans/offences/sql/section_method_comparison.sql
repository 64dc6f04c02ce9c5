-- uses: section_speed_fines, section_exit_fines
WITH fines AS (
  SELECT true AS by_distance, vid, xway, dir, time1, time2 FROM section_speed_fines
  UNION ALL SELECT false, vid, xway, dir, time1, time2 FROM section_exit_fines
), judged AS (
  SELECT *, NOT EXISTS (
    SELECT 1 FROM fines o
    WHERE o.by_distance <> f.by_distance AND o.vid = f.vid AND o.xway = f.xway AND o.dir = f.dir
      AND o.time1 <= f.time2 AND f.time1 <= o.time2) AS alone
  FROM fines f
)
SELECT xway, count(*) FILTER (by_distance) AS n_distance,
       count(*) FILTER (NOT by_distance) AS n_exit,
       count(*) FILTER (by_distance AND alone) AS n_distance_only,
       count(*) FILTER (NOT by_distance AND alone) AS n_exit_only
FROM judged GROUP BY xway
