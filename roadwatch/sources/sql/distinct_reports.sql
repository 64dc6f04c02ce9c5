-- uses: complete_reports
SELECT DISTINCT * FROM complete_reports
