-- with: pairs outliers horizons
SELECT p.group_id, p.target, p.peer, h.horizon, v.basis,
  CASE WHEN h.n = 0 THEN arg_max(o.k, o.report_date)
       WHEN h.n IS NULL THEN avg(o.k)
       ELSE avg(o.k) FILTER (WHERE o.report_date > CAST(DATE '2025-12-31' - to_years(h.n) AS DATE)
                            AND o.report_date <= DATE '2025-12-31') END AS factor,
  p.weight
FROM pairs p CROSS JOIN (VALUES ('qtr'), ('ttm')) v(basis) CROSS JOIN horizons h
LEFT JOIN outliers o ON o.group_id = p.group_id AND o.target = p.target AND o.peer = p.peer
  AND o.basis = v.basis AND o.kept
GROUP BY p.group_id, p.target, p.peer, h.horizon, h.n, v.basis, p.weight
