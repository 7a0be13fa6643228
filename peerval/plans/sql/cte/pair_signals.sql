-- with: outliers horizons
SELECT group_id, target, peer, horizon, report_date, k, tm AS trailing_mean,
  CAST(CASE WHEN tm IS NULL THEN NULL WHEN k < tm THEN 1 ELSE -1 END AS INTEGER) AS signal
FROM (
  SELECT o.group_id, o.target, o.peer, h.horizon, o.report_date, o.k,
    CASE WHEN count(o.k) OVER w = 4 * h.n THEN avg(o.k) OVER w END AS tm
  FROM (SELECT * FROM outliers WHERE basis = 'qtr' AND kept) o
  CROSS JOIN (SELECT * FROM horizons WHERE n BETWEEN 1 AND 10) h
  WINDOW w AS (PARTITION BY o.group_id, o.target, o.peer, h.horizon ORDER BY o.report_date
               ROWS BETWEEN 4 * h.n - 1 PRECEDING AND CURRENT ROW)
)
