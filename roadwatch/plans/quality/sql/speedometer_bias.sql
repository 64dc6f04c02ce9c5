-- uses: complete_reports
WITH steps AS (
  SELECT vid, spd, lag(spd) OVER track AS from_spd, time_s::BIGINT - lag(time_s) OVER track AS s,
         abs(pos::HUGEINT - lag(pos) OVER track)::DOUBLE AS metres
  FROM complete_reports WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time_s, pos, spd)
)
SELECT vid, count(*) AS n_steps,
       median((spd::BIGINT + from_spd) / 2 / (metres / s * 2.23694::DOUBLE)) AS median_ratio
FROM steps WHERE s BETWEEN 20 AND 40 AND metres > 0 AND spd >= 20 AND from_spd >= 20
GROUP BY vid HAVING n_steps >= 10
