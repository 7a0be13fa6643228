-- with: target_members horizons comparables
SELECT t.group_id, t.ticker AS target, h.horizon,
  CAST(CASE WHEN h.n IS NULL THEN 12 ELSE h.n + 1 END AS INTEGER) AS rank,
  max(c.own_pe) FILTER (WHERE c.basis = 'qtr') AS own_qtr_pe,
  max(c.peer_mean_pe) FILTER (WHERE c.basis = 'qtr') AS peer_mean_qtr_pe,
  max(c.weighted_pe) FILTER (WHERE c.basis = 'qtr') AS weighted_qtr_pe,
  max(c.adjusted_pe) FILTER (WHERE c.basis = 'qtr') AS adjusted_qtr_pe,
  max(c.own_pe) FILTER (WHERE c.basis = 'ttm') AS own_ttm_pe,
  max(c.peer_mean_pe) FILTER (WHERE c.basis = 'ttm') AS peer_mean_ttm_pe,
  max(c.weighted_pe) FILTER (WHERE c.basis = 'ttm') AS weighted_ttm_pe,
  max(c.adjusted_pe) FILTER (WHERE c.basis = 'ttm') AS adjusted_ttm_pe
FROM target_members t CROSS JOIN horizons h
LEFT JOIN comparables c ON c.group_id = t.group_id AND c.target = t.ticker AND c.horizon = h.horizon
GROUP BY t.group_id, t.ticker, h.horizon, h.n
