-- uses: complete_reports
SELECT vid, time_s, spd, xway, dir, seg, pos, count(*) OVER (PARTITION BY vid) AS n_reports
FROM complete_reports
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time_s DESC, report_id DESC) = 1
