-- with: pairs mean_pes horizons
SELECT p.group_id, p.target, h.horizon, v.basis, avg(m.mean_pe) AS peer_mean_pe,
  sum(p.weight * m.mean_pe) FILTER (WHERE p.weight IS NOT NULL AND m.mean_pe IS NOT NULL) AS wsum,
  sum(p.weight) FILTER (WHERE p.weight IS NOT NULL AND m.mean_pe IS NOT NULL) AS wcov
FROM pairs p CROSS JOIN horizons h CROSS JOIN (VALUES ('qtr'), ('ttm')) v(basis)
LEFT JOIN mean_pes m ON m.group_id = p.group_id AND m.ticker = p.peer AND m.horizon = h.horizon AND m.basis = v.basis
GROUP BY p.group_id, p.target, h.horizon, v.basis
