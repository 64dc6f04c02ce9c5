-- uses: distinct_reports, accident_alerts
SELECT report_id, time_s, r.vid, xway, dir, r.seg, min(abs(a.seg - r.seg)) AS segs_ahead,
       count(DISTINCT a.vid) AS n_stopped_vehicles
FROM distinct_reports r JOIN accident_alerts a USING (xway, dir)
WHERE spd > 0 AND dir IN (0, 1) AND a.vid <> r.vid AND time_s::BIGINT - time2 BETWEEN 0 AND 60
  AND (a.seg::HUGEINT - r.seg) * (1 - 2 * dir::BIGINT) BETWEEN 0 AND 4
GROUP BY ALL
