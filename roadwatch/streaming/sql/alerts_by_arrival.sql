-- uses: complete_reports
SELECT first(time_s) OVER frame AS time1, time_s AS time2, vid, xway, seg, dir, pos, delivery_no
FROM complete_reports WHERE spd = 0
WINDOW frame AS (PARTITION BY vid, dir ORDER BY delivery_no, report_id ROWS 3 PRECEDING)
QUALIFY count(*) OVER frame = 4 AND min(pos) OVER frame = max(pos) OVER frame
