-- uses: complete_reports
SELECT *, max(time_s::BIGINT) OVER (
            ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - time_s AS behind_s
FROM complete_reports WHERE seg BETWEEN 52 AND 56
