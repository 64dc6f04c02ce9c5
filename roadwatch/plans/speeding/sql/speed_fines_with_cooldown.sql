-- uses: distinct_reports
WITH RECURSIVE speeding AS (
  SELECT * FROM distinct_reports WHERE spd > 90
), fined(vid, fined_s) AS (
  SELECT vid, min(time_s)::BIGINT FROM speeding GROUP BY vid
  UNION ALL
  SELECT vid, min(time_s)::BIGINT FROM fined JOIN speeding USING (vid)
  WHERE time_s >= fined_s + 300 GROUP BY vid
)
SELECT report_id, time_s, vid, xway, seg, dir, spd,
       count(*) OVER wait - 1 AS n_absorbed, max(spd) OVER wait AS max_spd
FROM fined JOIN speeding USING (vid)
WHERE time_s BETWEEN fined_s AND fined_s + 299
WINDOW wait AS (PARTITION BY vid, fined_s)
QUALIFY row_number() OVER (PARTITION BY vid, fined_s ORDER BY time_s, report_id) = 1
