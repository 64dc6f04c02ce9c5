-- uses: registered_reports
SELECT report_id, time_s, vid, xway, seg, dir, spd, record_id, plate, fleet_id,
       CASE WHEN record_id IS NULL THEN 'unregistered'
            WHEN plate IS NULL THEN 'no_plate' ELSE 'ready' END AS status
FROM registered_reports WHERE spd > 90
