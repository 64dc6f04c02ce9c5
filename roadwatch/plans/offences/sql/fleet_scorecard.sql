-- uses: registered_reports
WITH steps AS (
  SELECT *, abs(pos::HUGEINT - lag(pos) OVER track) AS metres,
         lag(spd) OVER track - spd::BIGINT AS drop_mph,
         time_s::BIGINT - lag(time_s) OVER track BETWEEN 20 AND 40 AND metres <= 3600 AS is_step
  FROM registered_reports
  WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time_s, pos, spd)
)
SELECT fleet_id, count(DISTINCT vid) AS n_vehicles, count(*) AS n_reports,
       count(*) FILTER (spd > 90) AS n_speeding,
       coalesce(sum(metres) FILTER (is_step), 0)::BIGINT AS distance_m,
       count(*) FILTER (is_step AND drop_mph >= 40) AS n_sharp_slowdowns
FROM steps WHERE fleet_id IS NOT NULL GROUP BY fleet_id
