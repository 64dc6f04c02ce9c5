-- uses: complete_reports
SELECT xway, dir, seg, count(*) AS n_reports,
       list(spd ORDER BY spd)[(50 * count(*) + 99) // 100] AS p50_spd,
       list(spd ORDER BY spd)[(85 * count(*) + 99) // 100] AS p85_spd,
       coalesce(s.limit_mph, 90) AS limit_mph,
       count(*) FILTER (spd > coalesce(s.limit_mph, 90)) / count(*) AS share_over
FROM complete_reports LEFT JOIN road_segments s USING (xway, seg)
WHERE spd > 0 GROUP BY xway, dir, seg, s.limit_mph
