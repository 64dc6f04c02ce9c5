WITH newest AS (
  SELECT * FROM report_corrections
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY correction_id DESC) = 1
)
SELECT DISTINCT report_id, time_s, vid, spd, xway, lane, dir, seg, pos,
       NULL::BIGINT AS correction_id, 'kept' AS origin
FROM position_reports ANTI JOIN newest USING (report_id)
UNION ALL
SELECT report_id, time_s, vid, spd, xway, lane, dir, seg, pos, correction_id,
       if(report_id IN (SELECT report_id FROM position_reports), 'updated', 'inserted')
FROM newest WHERE NOT is_delete
