-- uses: complete_reports
WITH RECURSIVE moves AS MATERIALIZED (
  SELECT lag({'xway': xway, 'seg': seg}) OVER vehicle AS place, {'xway': xway, 'seg': seg} AS target
  FROM complete_reports
  WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, pos, xway, seg)
  QUALIFY time_s::BIGINT - lag(time_s) OVER vehicle BETWEEN 20 AND 40 AND place <> target
), places AS MATERIALIZED (
  SELECT place, count(*) FILTER (is_out) AS n_out, count(*) FILTER (NOT is_out) AS n_in,
         count(*) OVER () AS n
  FROM (SELECT place, true AS is_out FROM moves UNION ALL SELECT target, false FROM moves)
  GROUP BY place
), scores(iteration, place, score) AS (
  SELECT 0, place, 1 / n FROM places
  UNION ALL
  SELECT iteration + 1, place,
         0.15::DOUBLE / n + 0.85::DOUBLE
           * (coalesce(received, 0) + sum(if(n_out = 0, score, 0)) OVER () / n)
  FROM scores JOIN places USING (place) LEFT JOIN (
    SELECT target AS place, sum(score / n_out) AS received
    FROM scores JOIN places USING (place) JOIN moves USING (place) GROUP BY target
  ) USING (place)
  WHERE iteration < 20
)
SELECT place.xway AS xway, place.seg AS seg, n_in AS n_moves_in, score
FROM scores JOIN places USING (place) WHERE iteration = 20
