-- uses: section_speeds
WITH durations AS (
  SELECT xway, dir, floor(time1 / 1800)::BIGINT * 1800 AS window_start, time2::BIGINT - time1 AS s
  FROM section_speeds WHERE time2 > time1
), free_flow AS (
  SELECT xway, dir, list(s ORDER BY s)[(15 * count(*) + 99) // 100] AS p15_s
  FROM durations GROUP BY xway, dir
), windows AS (
  SELECT xway, dir, window_start, count(*) AS n_traversals,
         list(s ORDER BY s)[(50 * count(*) + 99) // 100] AS p50_s,
         list(s ORDER BY s)[(95 * count(*) + 99) // 100] AS p95_s
  FROM durations GROUP BY xway, dir, window_start
)
SELECT windows.*, p50_s / p15_s AS delay_index FROM windows JOIN free_flow USING (xway, dir)
