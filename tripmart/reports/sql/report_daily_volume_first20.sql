SELECT * FROM $report_daily_volume ORDER BY ALL LIMIT 20
