-- uses: stop_episodes
SELECT call_id, finding, count(s.vid) OVER (PARTITION BY call_id) AS n_stops,
       s.vid AS stop_vid, time1 AS stop_time1, time_s::BIGINT - raised_s AS lead_s
FROM patrol_calls c LEFT JOIN stop_episodes s
  ON s.xway = c.xway AND coalesce(c.dir, s.dir) = s.dir AND abs(s.seg::BIGINT - c.seg) <= 1
 AND time_s BETWEEN time1 AND time2::BIGINT + 600
QUALIFY row_number() OVER (
  PARTITION BY call_id
  ORDER BY s.vid IS DISTINCT FROM c.vid, time1 DESC, s.vid, s.dir, s.pos) = 1
