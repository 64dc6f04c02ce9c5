-- uses: clocked_reports
SELECT report_id, delivery_no, time_s, vid, xway, dir, seg, behind_s
FROM clocked_reports WHERE behind_s >= 180
