-- uses: complete_reports
WITH seen AS (
  SELECT zone_id, limit_mph, r.*,
         coalesce(list_contains(segs, seg), false)
           AND time_s >= from_s AND (to_s IS NULL OR time_s < to_s) AS inside
  FROM complete_reports r JOIN work_zones z ON r.xway = z.xway AND coalesce(z.dir, r.dir) = r.dir
), numbered AS (
  SELECT *, count(*) FILTER (NOT inside) OVER (
              PARTITION BY zone_id, vid, dir ORDER BY time_s, pos, seg, spd
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_outside
  FROM seen
), visits AS (
  SELECT zone_id, min(time_s) AS time1, max(time_s) FILTER (NOT inside) AS time2, vid, xway, dir,
         (sum(spd) FILTER (inside) // nullif(count(*) FILTER (inside), 0))::INT AS avg_spd,
         count(*) FILTER (inside) AS n_reports, limit_mph
  FROM numbered GROUP BY zone_id, limit_mph, vid, xway, dir, n_outside
)
SELECT * FROM visits WHERE time2 IS NOT NULL AND n_reports >= 5 AND avg_spd > limit_mph
