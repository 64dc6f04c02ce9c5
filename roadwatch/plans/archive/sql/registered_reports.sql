-- uses: distinct_reports
SELECT r.*, record_id, plate, fleet_id
FROM distinct_reports r LEFT JOIN vehicle_records v ON v.vid = r.vid AND valid_from_s <= time_s
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY valid_from_s DESC, record_id DESC) = 1
