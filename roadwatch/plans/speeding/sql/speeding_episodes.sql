-- uses: complete_reports
WITH marked AS (
  SELECT *, row_number() OVER track AS i,
         coalesce(lag(spd) OVER track > 90
                  AND time_s::BIGINT - lag(time_s) OVER track <= 180, false) AS continues
  FROM complete_reports
  WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time_s, pos, seg, spd)
), numbered AS (
  SELECT *, count(*) FILTER (NOT continues)
              OVER (PARTITION BY vid, xway, dir ORDER BY i) AS episode_no
  FROM marked WHERE spd > 90
)
SELECT vid, xway, dir, episode_no, min(time_s) AS time1, max(time_s) AS time2,
       arg_min(seg, i) AS first_seg, arg_max(seg, i) AS last_seg,
       count(*) AS n_reports, max(spd) AS max_spd
FROM numbered GROUP BY ALL
