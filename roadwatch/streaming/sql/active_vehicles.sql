-- uses: complete_reports
-- These are the true counts, which a sketch gives only while it has seen few vehicles.
SELECT xway, floor(time_s / 300)::BIGINT * 300 - age AS window_start,
       count(DISTINCT vid) AS approx_vehicles
FROM complete_reports, range(0, 900, 300) AS ages(age) GROUP BY ALL
