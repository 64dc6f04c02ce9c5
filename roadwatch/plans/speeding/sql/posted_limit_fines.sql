-- uses: distinct_reports
WITH limits AS (
  SELECT report_id, coalesce(limit_mph, 90) AS limit_mph, NULL::BIGINT AS zone_id
  FROM distinct_reports LEFT JOIN road_segments USING (xway, seg)
  UNION ALL
  SELECT report_id, limit_mph, zone_id
  FROM distinct_reports r JOIN work_zones z USING (xway)
  WHERE coalesce(z.dir, r.dir) = r.dir AND list_contains(segs, seg)
    AND time_s >= from_s AND (to_s IS NULL OR time_s < to_s)
), strictest AS (
  SELECT * FROM limits
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY limit_mph, zone_id NULLS LAST) = 1
)
SELECT report_id, time_s, vid, xway, seg, dir, spd, limit_mph, zone_id
FROM distinct_reports JOIN strictest USING (report_id) WHERE spd > limit_mph
