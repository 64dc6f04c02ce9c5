-- uses: complete_reports
WITH points AS (
  SELECT vid, xway, dir, time_s::BIGINT AS time_s, min(pos)::HUGEINT AS pos
  FROM complete_reports GROUP BY ALL
), steps AS (
  SELECT *, lead(time_s) OVER track - time_s AS s, lead(pos) OVER track - pos AS metres
  FROM points WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), seconds AS (
  SELECT *, unnest(range(if(s <= 180, s, 1))) AS elapsed FROM steps
)
SELECT vid, xway, dir, (time_s + elapsed)::INT AS tick_s,
       pos::DOUBLE + if(elapsed = 0, 0, metres::DOUBLE * elapsed / s) AS est_pos,
       elapsed = 0 AS is_observed
FROM seconds WHERE (time_s + elapsed) % 60 = 0
