-- uses: complete_reports
SELECT min(time_s) OVER frame AS time1, time_s AS time2, vid, xway, seg, dir, pos,
       (count(*) OVER frame)::INT AS n_reports,
       try_cast(max(pos::HUGEINT) OVER frame - min(pos) OVER frame AS BIGINT) AS pos_spread,
       count(*) OVER frame = 4 AND max(pos) OVER frame = min(pos) OVER frame AS is_alert
FROM complete_reports WHERE spd = 0
WINDOW frame AS (PARTITION BY vid, dir ORDER BY time_s, pos, xway, seg ROWS 3 PRECEDING)
