-- uses: distinct_reports
WITH speeders AS (
  SELECT xway, vid, count(*) AS n_fines, count(DISTINCT seg) AS n_segments, max(spd) AS max_spd
  FROM distinct_reports WHERE spd > 90 GROUP BY ALL
)
SELECT xway,
       row_number() OVER (PARTITION BY xway ORDER BY n_fines DESC, max_spd DESC, vid)::INT
         AS rank_no,
       vid, n_fines, n_segments, max_spd
FROM speeders QUALIFY rank_no <= 10
