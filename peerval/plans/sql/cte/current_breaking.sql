SELECT group_id, ticker, report_date, eps, revenue, dividend, entered_at, CAST(n - 1 AS INTEGER) AS corrections
FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, ticker, report_date ORDER BY entered_at DESC) AS rn,
    count(*) OVER (PARTITION BY group_id, ticker, report_date) AS n
  FROM breaking_reports
) WHERE rn = 1
