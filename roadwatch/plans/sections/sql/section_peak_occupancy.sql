-- uses: section_sessions
WITH presence AS (
  SELECT xway, dir, time1, unnest(range(time1, time2::BIGINT + 1)) AS s FROM section_sessions
), seconds AS (
  SELECT xway, dir, s, count(*) AS present, count(*) FILTER (s = time1) AS n_arrivals
  FROM presence GROUP BY ALL
)
SELECT xway, dir, sum(n_arrivals)::BIGINT AS n_sessions, max(present) AS peak_vehicles,
       first(s ORDER BY present DESC, s)::INT AS peak_s, count(*) AS occupied_s
FROM seconds GROUP BY ALL
