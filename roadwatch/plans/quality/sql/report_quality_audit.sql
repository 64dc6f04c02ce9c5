SELECT xway, count(*) AS n_rows, count(*) - count(DISTINCT report_id) AS n_repeats,
       count(*) FILTER (list_count([time_s, vid, spd, xway, lane, dir, seg, pos]) < 8)
         AS n_incomplete,
       count(*) FILTER (spd < 0 OR spd > 150) AS n_bad_spd,
       count(*) FILTER (dir NOT IN (0, 1) OR lane NOT BETWEEN 0 AND 4) AS n_bad_code,
       count(*) FILTER (xway IS NOT NULL AND seg IS NOT NULL AND start_pos IS NULL)
         AS n_unknown_segment,
       count(*) FILTER (pos < start_pos OR pos >= end_pos) AS n_misplaced
FROM position_reports LEFT JOIN road_segments USING (xway, seg) GROUP BY xway
