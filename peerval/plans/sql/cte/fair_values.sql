-- with: target_members valuation_qtrs horizons bases extended comparables
SELECT t.group_id, t.ticker AS target, h.horizon, q.quarter,
  CASE WHEN b.ticker IS NOT NULL THEN b.eps ELSE e.eps END * cq.adjusted_pe * 4 AS fv_qtr,
  CASE WHEN b.ticker IS NOT NULL THEN b.ttm_eps ELSE e.ttm_eps END * ct.adjusted_pe AS fv_ttm
FROM target_members t JOIN valuation_qtrs q ON q.group_id = t.group_id CROSS JOIN horizons h
LEFT JOIN bases b ON b.group_id = t.group_id AND b.ticker = t.ticker AND b.report_date = q.quarter
LEFT JOIN extended e ON e.group_id = t.group_id AND e.ticker = t.ticker AND e.report_date = q.quarter
LEFT JOIN comparables cq ON cq.group_id = t.group_id AND cq.target = t.ticker AND cq.horizon = h.horizon AND cq.basis = 'qtr'
LEFT JOIN comparables ct ON ct.group_id = t.group_id AND ct.target = t.ticker AND ct.horizon = h.horizon AND ct.basis = 'ttm'
