-- uses: section_visits
SELECT time1, time2, vid, exit_xway AS xway, dir, avg_spd
FROM section_visits WHERE time2 IS NOT NULL AND n_reports >= 5 AND avg_spd > 60
