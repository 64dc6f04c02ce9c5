-- uses: session_reports
SELECT min(time_s) AS time1, max(time_s) AS time2, vid, xway, dir,
       (max(pos)::HUGEINT - min(pos))::DOUBLE / (max(time_s)::BIGINT - min(time_s))
         * 2.23694::DOUBLE AS avg_spd,
       max(delivery_no) AS last_delivery_no
FROM session_reports GROUP BY vid, xway, dir, session_no HAVING count(DISTINCT seg) = 5
