-- uses: complete_reports
SELECT time_s, vid, xway, seg, dir, spd FROM complete_reports WHERE spd > 90
