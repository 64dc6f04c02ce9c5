-- uses: distinct_reports
WITH delays AS (
  SELECT xway, received_s::BIGINT - time_s AS s,
         max(time_s) OVER (PARTITION BY vid, dir ORDER BY report_id) > time_s AS is_overtaken
  FROM distinct_reports
)
SELECT xway, count(*) AS n_reports, count(*) FILTER (is_overtaken) AS n_out_of_order,
       list(s ORDER BY s)[(50 * count(*) + 99) // 100] AS p50_delay_s,
       list(s ORDER BY s)[(99 * count(*) + 99) // 100] AS p99_delay_s, max(s) AS max_delay_s
FROM delays GROUP BY xway
