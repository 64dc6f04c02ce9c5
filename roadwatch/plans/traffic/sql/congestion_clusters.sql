-- uses: complete_reports
WITH RECURSIVE slow AS MATERIALIZED (
  SELECT xway, dir, seg, floor(time_s / 300)::INT AS slot, list(vid) AS vids,
         row_number() OVER (ORDER BY xway, dir, slot, seg) AS id
  FROM complete_reports GROUP BY xway, dir, seg, slot HAVING count(*) >= 3 AND avg(spd) < 35
), touching AS MATERIALIZED (
  SELECT a.id, b.id AS other FROM slow a JOIN slow b USING (xway, dir)
  WHERE abs(a.seg::BIGINT - b.seg) <= 1 AND abs(a.slot - b.slot) <= 1
), reached(id, origin) AS (
  SELECT id, id FROM slow
  UNION
  SELECT other, origin FROM reached JOIN touching USING (id) WHERE origin < other
), jams AS (
  SELECT id, min(origin) AS jam FROM reached GROUP BY id
)
SELECT xway, dir, min(slot) AS first_slot, arg_min(seg, id) AS start_seg, max(slot) AS last_slot,
       min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS n_cells,
       list_unique(flatten(list(vids)))::BIGINT AS n_vehicles
FROM slow JOIN jams USING (id) GROUP BY xway, dir, jam
