FROM $report_monthly_price
