-- uses: distinct_reports
SELECT report_id, vid, xway, dir, seg, pos, spd, received_s,
       lead(received_s) OVER (PARTITION BY vid ORDER BY received_s, report_id) AS resumed_s
FROM distinct_reports
QUALIFY lane IN (1, 2, 3)
    AND coalesce(resumed_s, max(received_s) OVER ())::BIGINT - received_s > 180
