-- with: routed current_breaking
SELECT group_id, ticker, report_date,
  CASE WHEN r.ticker IS NOT NULL THEN 'statement' WHEN b.ticker IS NOT NULL THEN 'breaking' ELSE 'forecast' END AS source,
  CASE WHEN r.ticker IS NOT NULL THEN r.eps WHEN b.ticker IS NOT NULL THEN b.eps ELSE f.eps END AS eps,
  CASE WHEN b.ticker IS NOT NULL THEN b.eps ELSE f.eps END AS provisional_eps
FROM current_breaking b
FULL JOIN (
  SELECT * FROM forecast_history
  QUALIFY row_number() OVER (PARTITION BY group_id, ticker, report_date ORDER BY forecast_date DESC) = 1
) f USING (group_id, ticker, report_date)
LEFT JOIN routed r USING (ticker, report_date)
