-- uses: complete_reports, section_speeds
SELECT mph::INT AS limit_mph,
       (SELECT count(*) FROM complete_reports WHERE spd > mph) AS n_speed_fines,
       (SELECT count(DISTINCT vid) FROM complete_reports WHERE spd > mph) AS n_speeders,
       (SELECT count(*) FROM section_speeds WHERE time2 > time1 AND avg_spd > mph)
         AS n_section_fines,
       (SELECT count(DISTINCT vid) FROM section_speeds WHERE time2 > time1 AND avg_spd > mph)
         AS n_section_speeders
FROM range(50, 121, 5) limits(mph)
