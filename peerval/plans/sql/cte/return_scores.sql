-- with: returns_long horizons
SELECT group_id, ticker, return_window, horizon, report_date, aroi, tm AS trailing_mean,
  CAST(CASE WHEN tm IS NULL THEN NULL WHEN aroi > tm THEN 1 ELSE -1 END AS INTEGER) AS signal
FROM (
  SELECT r.group_id, r.ticker, r.return_window, h.horizon, r.report_date, r.aroi,
    CASE WHEN count(r.aroi) OVER w = 4 * h.n THEN avg(r.aroi) OVER w END AS tm
  FROM (SELECT * FROM returns_long WHERE return_window <> 'Max Year' AND aroi IS NOT NULL) r
  CROSS JOIN (SELECT * FROM horizons WHERE n BETWEEN 1 AND 10) h
  WINDOW w AS (PARTITION BY r.group_id, r.ticker, r.return_window, h.horizon ORDER BY r.report_date
               ROWS BETWEEN 4 * h.n - 1 PRECEDING AND CURRENT ROW)
)
