-- with: target_members horizons pair_signals pairs return_scores renormalized upsides
SELECT t.group_id, t.ticker AS target, h.horizon, w.return_window, l.signal_date, l.signal,
  coalesce(x.n, 0) AS n, x.hit_rate, u.upside
FROM target_members t CROSS JOIN (SELECT * FROM horizons WHERE n BETWEEN 1 AND 10) h
CROSS JOIN (VALUES ('01 Year'), ('03 Year'), ('05 Year'), ('10 Year')) w(return_window)
LEFT JOIN (
  SELECT group_id, target, horizon, max(report_date) AS signal_date, arg_max(signal, report_date) AS signal
  FROM renormalized GROUP BY ALL
) l ON l.group_id = t.group_id AND l.target = t.ticker AND l.horizon = h.horizon
LEFT JOIN (
  SELECT s.group_id, s.target, s.horizon, r.return_window, count(*) AS n,
    avg(CASE WHEN s.signal = r.signal THEN 1 ELSE 0 END) AS hit_rate
  FROM renormalized s JOIN return_scores r ON r.group_id = s.group_id AND r.ticker = s.target
    AND r.horizon = s.horizon AND r.report_date = s.report_date AND r.signal IS NOT NULL
  GROUP BY ALL
) x ON x.group_id = t.group_id AND x.target = t.ticker AND x.horizon = h.horizon AND x.return_window = w.return_window
LEFT JOIN upsides u ON u.group_id = t.group_id AND u.target = t.ticker AND u.horizon = h.horizon
