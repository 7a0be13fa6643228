-- with: all_peer_signal_rows return_scores
SELECT *, (under + over) / n AS hit_rate FROM (
  SELECT p.group_id, p.target, p.peer, r.return_window, p.horizon, count(*) AS n,
    count(*) FILTER (WHERE p.signal = 1 AND r.signal = 1) AS under,
    count(*) FILTER (WHERE p.signal = -1 AND r.signal = -1) AS over
  FROM all_peer_signal_rows p JOIN return_scores r ON r.group_id = p.group_id AND r.ticker = p.target AND r.horizon = p.horizon
    AND r.report_date = p.report_date
  WHERE p.signal IS NOT NULL AND r.signal IS NOT NULL
  GROUP BY p.group_id, p.target, p.peer, r.return_window, p.horizon
)
