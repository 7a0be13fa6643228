-- with: target_members horizons mean_pes peer_pe peer_factor_rows
SELECT t.group_id, t.ticker AS target, h.horizon, v.basis, own.mean_pe AS own_pe, pp.peer_mean_pe,
  pp.wsum / nullif(pp.wcov, 0) AS weighted_pe,
  pp.wsum / nullif(pp.wcov, 0) * f.factor AS adjusted_pe
FROM target_members t CROSS JOIN horizons h CROSS JOIN (VALUES ('qtr'), ('ttm')) v(basis)
LEFT JOIN mean_pes own ON own.group_id = t.group_id AND own.ticker = t.ticker AND own.horizon = h.horizon AND own.basis = v.basis
LEFT JOIN peer_pe pp ON pp.group_id = t.group_id AND pp.target = t.ticker AND pp.horizon = h.horizon AND pp.basis = v.basis
LEFT JOIN (
  SELECT group_id, target, horizon, basis,
    sum(weight * factor) FILTER (WHERE weight IS NOT NULL AND factor IS NOT NULL)
      / nullif(sum(weight) FILTER (WHERE weight IS NOT NULL AND factor IS NOT NULL), 0) AS factor
  FROM peer_factor_rows GROUP BY ALL
) f ON f.group_id = t.group_id AND f.target = t.ticker AND f.horizon = h.horizon AND f.basis = v.basis
