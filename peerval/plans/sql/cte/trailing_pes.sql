-- with: routed quarter_means
SELECT *, price / nullif(ttm_eps, 0) AS ttm_pe FROM (
  SELECT r.ticker, r.report_date, q.close AS price, r.eps,
    CASE WHEN count(r.eps) OVER w = 4 THEN sum(r.eps) OVER w END AS ttm_eps
  FROM routed r JOIN quarter_means q ON q.ticker = r.ticker AND q.qe = r.report_date
  WINDOW w AS (PARTITION BY r.ticker ORDER BY r.report_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
