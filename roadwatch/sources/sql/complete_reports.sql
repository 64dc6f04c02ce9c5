SELECT * FROM position_reports WHERE COLUMNS(*) IS NOT NULL
