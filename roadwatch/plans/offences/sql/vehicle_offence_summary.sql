-- uses: speed_fines, section_speed_fines, section_exit_fines, accident_alerts
WITH findings AS (
  SELECT 'speed' AS kind, vid, time_s AS time1, time_s AS time2, spd FROM speed_fines
  UNION ALL SELECT 'section', vid, time1, time2, NULL FROM section_speed_fines
  UNION ALL SELECT 'exit', vid, time1, time2, NULL FROM section_exit_fines
  UNION ALL SELECT 'accident', vid, time1, time2, NULL FROM accident_alerts
)
SELECT vid, count(*) FILTER (kind = 'speed') AS n_speed_fines,
       count(*) FILTER (kind = 'section') AS n_section_fines,
       count(*) FILTER (kind = 'exit') AS n_exit_fines,
       count(*) FILTER (kind = 'accident') AS n_alerts,
       min(time1) AS first_s, max(time2) AS last_s, max(spd) AS max_spd
FROM findings GROUP BY vid
