-- uses: complete_reports
SELECT min(time_s) OVER frame AS time1, time_s AS time2, vid, xway, seg, dir, pos
FROM complete_reports
WINDOW frame AS (PARTITION BY vid, dir ORDER BY time_s, pos, xway, seg, spd ROWS 3 PRECEDING)
QUALIFY count(*) OVER frame = 4 AND min(pos) OVER frame = max(pos) OVER frame
