-- uses: complete_reports
WITH points AS (
  SELECT vid, xway, dir, time_s, min(seg) AS seg FROM complete_reports GROUP BY ALL
), steps AS (
  SELECT *, lead(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) - time_s::BIGINT AS s
  FROM points
)
SELECT xway, dir, seg, count(*) AS n_steps, count(*) FILTER (s > 90) AS n_silences,
       count(*) FILTER (s > 180) AS n_session_breaks,
       count(DISTINCT vid) FILTER (s > 90) AS n_vehicles, max(s)::INT AS longest_s
FROM steps WHERE s <= 900 GROUP BY ALL HAVING n_silences > 0
