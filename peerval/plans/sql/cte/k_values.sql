-- with: pairs bases
SELECT d.group_id, d.target, d.peer, d.report_date,
  t.qtr_pe / nullif(p.qtr_pe, 0) AS k_qtr, t.ttm_pe / nullif(p.ttm_pe, 0) AS k_ttm
FROM (
  SELECT DISTINCT x.group_id, x.target, x.peer, b.report_date
  FROM pairs x JOIN bases b ON b.group_id = x.group_id AND (b.ticker = x.target OR b.ticker = x.peer)
) d
LEFT JOIN bases t ON t.group_id = d.group_id AND t.ticker = d.target AND t.report_date = d.report_date
LEFT JOIN bases p ON p.group_id = d.group_id AND p.ticker = d.peer AND p.report_date = d.report_date
