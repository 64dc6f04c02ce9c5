-- uses: section_speeds
SELECT * FROM section_speeds WHERE time2 > time1 AND avg_spd > 60
