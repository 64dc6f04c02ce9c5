-- uses: complete_reports
WITH steps AS (
  SELECT vid, xway, dir, time_s, pos, 1 - 2 * dir AS sign,
         lag(time_s::BIGINT) OVER track AS from_s, lag(pos::HUGEINT) OVER track AS from_pos
  FROM complete_reports WHERE dir IN (0, 1)
  WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time_s, pos)
), crossings AS (
  SELECT vid, xway, dir, time_s, (gate = 91713) = (dir = 0) AS is_exit,
         from_s + (time_s - from_s) * (gate - from_pos)::DOUBLE / (pos - from_pos)::DOUBLE AS at_s
  FROM (SELECT *, unnest([83668, 91713]) AS gate FROM steps)
  WHERE time_s - from_s BETWEEN 1 AND 180 AND abs(pos - from_pos) <= 90 * (time_s - from_s)
    AND (gate - from_pos) * sign > 0 AND (pos::HUGEINT - gate) * sign >= 0
), passes AS (
  SELECT vid, xway, dir, time_s AS time2, lag(at_s) OVER track AS entry_s, at_s AS exit_s
  FROM crossings
  WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY at_s)
  QUALIFY is_exit AND NOT lag(is_exit) OVER track
)
SELECT *, 8045 / (exit_s - entry_s) * 2.23694::DOUBLE AS avg_spd FROM passes
