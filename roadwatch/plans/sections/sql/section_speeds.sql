-- uses: incremental_section_speeds
SELECT time1, time2, vid, xway, dir, avg_spd FROM incremental_section_speeds
