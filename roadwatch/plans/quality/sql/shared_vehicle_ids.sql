-- uses: complete_reports
WITH steps AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER vehicle AS s,
         if(xway = lag(xway) OVER vehicle,
            abs(pos::HUGEINT - lag(pos) OVER vehicle) > 200 + 90 * s, s < 20) AS is_jump
  FROM complete_reports WINDOW vehicle AS (PARTITION BY vid ORDER BY time_s, pos, xway)
)
SELECT vid, count(*) AS n_reports, count(DISTINCT xway) AS n_highways,
       count(*) FILTER (is_jump) AS n_jumps, min(time_s) FILTER (is_jump) AS first_jump_s
FROM steps GROUP BY vid HAVING n_jumps >= 5
