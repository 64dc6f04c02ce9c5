-- uses: complete_reports, accident_alerts
WITH events AS (
  SELECT xway, dir, floor(time_s / 3600)::INT AS hour_no, vid, spd FROM complete_reports
  UNION ALL SELECT xway, dir, floor(time2 / 3600)::INT, vid, NULL FROM accident_alerts
)
SELECT xway, dir, hour_no, count(spd) AS n_reports, count(DISTINCT vid) AS n_vehicles,
       count(*) FILTER (spd > 90) AS n_speed_fines,
       count(DISTINCT vid) FILTER (spd > 90) AS n_speeders, count(*) - count(spd) AS n_alerts
FROM events GROUP BY CUBE (xway, dir, hour_no) HAVING count(*) > 0
