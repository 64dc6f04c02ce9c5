-- uses: session_reports
WITH totals AS (
  SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2,
         min(pos) AS min_pos, max(pos) AS max_pos, count(*) AS n_reports, list(DISTINCT seg) AS segs
  FROM session_reports GROUP BY vid, xway, dir, session_no
)
SELECT * EXCLUDE (segs), len(segs)::INT AS n_segments,
       coalesce(array_to_string([s FOR s IN range(52, 57) IF NOT list_contains(segs, s)], ','), '')
         AS missing_segs,
       len(segs) = 5 AS is_complete
FROM totals
