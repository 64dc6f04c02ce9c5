-- uses: stop_episodes
WITH RECURSIVE stops AS (
  SELECT *, row_number() OVER (ORDER BY vid, dir, time1, pos) AS id,
         pos::HUGEINT * (1 - 2 * dir) AS along
  FROM stop_episodes WHERE dir IN (0, 1)
), parents AS (
  SELECT s.id, first(p.id ORDER BY p.along, p.time1, p.vid) AS parent
  FROM stops s JOIN stops p USING (xway, dir)
  WHERE p.vid <> s.vid AND p.along - s.along BETWEEN 100 AND 3000
    AND p.time1 < s.time1 AND p.time2 >= s.time1
  GROUP BY s.id
), traced(id, root, depth) AS (
  SELECT id, id, 0 FROM stops ANTI JOIN parents USING (id)
  UNION ALL
  SELECT parents.id, root, depth + 1 FROM traced JOIN parents ON parent = traced.id
)
SELECT s.vid, s.xway, s.dir, s.time1, s.pos,
       r.vid AS root_vid, r.time1 AS root_time1, r.pos AS root_pos, depth
FROM traced JOIN stops s USING (id) JOIN stops r ON r.id = root
