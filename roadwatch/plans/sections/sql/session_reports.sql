-- uses: complete_reports
WITH marked AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS gap
  FROM complete_reports WHERE seg BETWEEN 52 AND 56
)
SELECT *, count(*) FILTER (gap > 180)
            OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS session_no
FROM marked
