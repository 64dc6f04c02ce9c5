-- uses: stop_episodes
SELECT xway, dir, a.vid AS vid_a, a.time1 AS time1_a, a.pos AS pos_a,
       b.vid AS vid_b, b.time1 AS time1_b, b.pos AS pos_b,
       least(a.time2, b.time2)::BIGINT - greatest(a.time1, b.time1) AS overlap_s
FROM stop_episodes a JOIN stop_episodes b USING (xway, dir)
WHERE a.vid < b.vid AND abs(a.pos::HUGEINT - b.pos) <= 50
  AND a.time1 <= b.time2 AND b.time1 <= a.time2
