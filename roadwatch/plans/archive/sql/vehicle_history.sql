WITH versions AS (
  SELECT vid, valid_from_s, vehicle_class, fleet_id,
         nullif(translate(plate, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
           AS plate
  FROM vehicle_records
  QUALIFY record_id = max(record_id) OVER (PARTITION BY vid, valid_from_s)
), changes AS (
  SELECT * FROM versions
  QUALIFY row(plate, vehicle_class, fleet_id) IS DISTINCT FROM
          lag(row(plate, vehicle_class, fleet_id)) OVER (PARTITION BY vid ORDER BY valid_from_s)
)
SELECT vid, valid_from_s,
       lead(valid_from_s) OVER (PARTITION BY vid ORDER BY valid_from_s) AS valid_to_s,
       plate, vehicle_class, fleet_id
FROM changes
