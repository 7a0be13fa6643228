-- with: outliers returns_long
SELECT group_id, target, peer, return_window, n, slope, intercept, r2, latest_date, latest_k, intercept + slope * latest_k AS expected_return
FROM (
  SELECT k.group_id, k.target, k.peer, r.return_window, count(*) AS n,
    CASE WHEN min(k) < max(k) THEN regr_slope(aroi, k) END AS slope,
    CASE WHEN min(k) < max(k) THEN regr_intercept(aroi, k) END AS intercept,
    CASE WHEN min(k) < max(k) AND min(aroi) < max(aroi) THEN regr_r2(aroi, k) END AS r2
  FROM outliers k JOIN returns_long r ON r.group_id = k.group_id AND r.ticker = k.target AND r.report_date = k.report_date
  WHERE k.kept AND k.basis = 'qtr' AND r.aroi IS NOT NULL AND r.return_window <> 'Max Year'
  GROUP BY k.group_id, k.target, k.peer, r.return_window
) JOIN (
  SELECT group_id, target, peer, max(report_date) AS latest_date, arg_max(k, report_date) AS latest_k
  FROM outliers WHERE kept AND basis = 'qtr' GROUP BY group_id, target, peer
) USING (group_id, target, peer)
