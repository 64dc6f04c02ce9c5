-- uses: complete_reports, stop_episodes
WITH stops AS (
  SELECT xway, dir, seg, count(*) AS n_stops FROM stop_episodes GROUP BY ALL
), traffic AS (
  SELECT xway, dir, seg, count(DISTINCT vid) AS n_vehicles FROM complete_reports GROUP BY ALL
)
SELECT xway,
       row_number() OVER (
         PARTITION BY xway ORDER BY n_stops / n_vehicles DESC, n_stops DESC, dir, seg)::INT
         AS rank_no,
       dir, seg, n_stops, n_vehicles, 1000 * n_stops / n_vehicles AS stops_per_1000
FROM stops JOIN traffic USING (xway, dir, seg) WHERE n_vehicles >= 20 QUALIFY rank_no <= 3
