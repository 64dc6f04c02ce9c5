-- uses: complete_reports
SELECT min(report_id) AS report_id, time_s, vid, spd, xway, lane, dir, seg, pos,
       count(*) AS n_copies, floor(time_s / 3600)::INT AS hour_no
FROM complete_reports GROUP BY ALL
