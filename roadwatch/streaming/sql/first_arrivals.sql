-- uses: complete_reports
SELECT report_id, delivery_no, time_s, vid, spd, xway, lane, dir, seg, pos FROM complete_reports
QUALIFY row_number() OVER (
  PARTITION BY time_s, vid, spd, xway, lane, dir, seg, pos ORDER BY delivery_no, report_id) = 1
