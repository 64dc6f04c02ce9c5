-- uses: complete_reports
WITH numbered AS (
  SELECT *, seg BETWEEN 52 AND 56 AS inside,
         count(*) FILTER (seg NOT BETWEEN 52 AND 56) OVER (
           PARTITION BY vid, dir ORDER BY time_s, pos, xway, seg, spd
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_outside
  FROM complete_reports
)
SELECT vid, dir, row_number() OVER (PARTITION BY vid, dir ORDER BY n_outside) AS visit_no,
       min(time_s) AS time1, max(time_s) FILTER (NOT inside) AS time2,
       max(xway) FILTER (NOT inside) AS exit_xway, count(*) FILTER (inside) AS n_reports,
       (sum(spd) FILTER (inside))::BIGINT AS spd_sum, (spd_sum // n_reports)::INT AS avg_spd
FROM numbered GROUP BY vid, dir, n_outside HAVING bool_or(inside)
