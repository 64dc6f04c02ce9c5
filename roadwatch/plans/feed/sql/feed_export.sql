-- uses: complete_reports
SELECT concat_ws(',', time_s, vid, spd, xway, lane, dir, seg, pos) AS line FROM complete_reports
