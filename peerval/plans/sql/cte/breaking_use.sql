-- with: current_breaking bases
SELECT b.group_id, b.ticker, b.report_date, b.eps, b.revenue, b.dividend,
  EXISTS (SELECT 1 FROM bases x WHERE x.is_breaking AND x.group_id = b.group_id
          AND x.ticker = b.ticker AND x.report_date = b.report_date) AS used
FROM current_breaking b
