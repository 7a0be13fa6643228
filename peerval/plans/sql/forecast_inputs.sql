SELECT f.group_id, f.ticker, f.report_date, f.eps, f.revenue_millions * 1000000 AS revenue, f.dividend,
  EXISTS (SELECT 1 FROM roster r WHERE r.group_id = f.group_id AND r.ticker = f.ticker) AS in_roster
FROM forecasts f
