-- with: admission routed quarter_means
SELECT * FROM (
  SELECT m.group_id, m.ticker, r.report_date, q.close AS price, r.eps, r.revenue, q.dividend AS bdiv, m.lim,
    row_number() OVER (PARTITION BY m.group_id, m.ticker ORDER BY r.report_date DESC) AS rn
  FROM (
    SELECT a.group_id, a.ticker, CASE WHEN g.years_requested > 0 THEN g.years_requested * 4 END AS lim
    FROM admission a LEFT JOIN peer_groups g ON g.group_id = a.group_id WHERE a.status = 'admitted'
  ) m
  JOIN routed r ON r.ticker = m.ticker
  LEFT JOIN quarter_means q ON q.ticker = r.ticker AND q.qe = r.report_date
  WHERE m.lim IS NULL OR q.ticker IS NOT NULL
) WHERE lim IS NULL OR rn <= lim
