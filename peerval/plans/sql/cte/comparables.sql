-- with: target_members horizons mean_pes peer_pe target_factor_rows
SELECT t.group_id, t.ticker AS target, h.horizon, v.basis, own.mean_pe AS own_pe,
  pp.peer_mean_pe,
  CASE WHEN f.factor IS NOT NULL THEN coalesce(pp.wsum, 0) END AS weighted_pe,
  CASE WHEN f.factor IS NOT NULL THEN coalesce(pp.wsum, 0) END * f.factor AS adjusted_pe,
  CASE WHEN f.factor IS NOT NULL THEN coalesce(pp.wcov, 0) END AS weight_covered
FROM target_members t CROSS JOIN horizons h CROSS JOIN (VALUES ('qtr'), ('ttm')) v(basis)
LEFT JOIN mean_pes own ON own.group_id = t.group_id AND own.ticker = t.ticker AND own.horizon = h.horizon AND own.basis = v.basis
LEFT JOIN peer_pe pp ON pp.group_id = t.group_id AND pp.target = t.ticker AND pp.horizon = h.horizon AND pp.basis = v.basis
LEFT JOIN target_factor_rows f ON f.group_id = t.group_id AND f.target = t.ticker AND f.horizon = h.horizon AND f.basis = v.basis
