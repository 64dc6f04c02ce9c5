-- uses: vehicle_trips
SELECT from_xway, floor(from_seg / 10)::INT AS from_zone,
       to_xway, floor(to_seg / 10)::INT AS to_zone,
       count(*) AS n_trips, count(DISTINCT vid) AS n_vehicles,
       list_sort(list(time2::BIGINT - time1))[(count(*) + 1) // 2] AS median_duration_s
FROM vehicle_trips WHERE time2 > time1 GROUP BY ALL
