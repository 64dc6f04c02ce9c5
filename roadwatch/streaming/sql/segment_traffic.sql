-- uses: complete_reports
SELECT xway, dir, seg, floor(time_s / 300)::BIGINT * 300 AS window_start, count(*) AS n_reports,
       count(*) FILTER (spd > 90) AS n_speeding, count(*) FILTER (spd = 0) AS n_stopped,
       avg(spd) AS avg_spd
FROM complete_reports GROUP BY ALL
