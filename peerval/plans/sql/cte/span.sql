-- with: routed
SELECT ticker, min(report_date) AS first_report_date, max(report_date) AS last_report_date,
  CAST(floor(datediff('day', min(report_date), max(report_date)) / 365) AS INTEGER) AS years_available
FROM routed GROUP BY ticker
