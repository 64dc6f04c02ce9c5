-- uses: complete_reports
WITH RECURSIVE moving AS MATERIALIZED (
  SELECT * FROM complete_reports
  WHERE spd > 0 AND vid NOT IN (
    SELECT vid FROM complete_reports GROUP BY vid, time_s HAVING count(DISTINCT xway) > 1)
), links AS MATERIALIZED (
  SELECT a.vid, b.vid AS other FROM moving a JOIN moving b USING (xway, dir, seg)
  WHERE a.vid <> b.vid AND abs(a.time_s::BIGINT - b.time_s) <= 5
    AND abs(a.pos::HUGEINT - b.pos) <= 100
  GROUP BY ALL HAVING count(DISTINCT (xway, seg)) >= 6
), reached(vid, member) AS (
  SELECT vid, vid FROM links
  UNION
  SELECT other, member FROM reached JOIN links USING (vid)
)
SELECT vid, min(member) AS group_vid, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.vid = reached.vid) AS n_links
FROM reached GROUP BY vid
