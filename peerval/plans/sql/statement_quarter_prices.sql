-- with: routed quarter_means
SELECT r.ticker, r.report_date, r.eps, q.close AS price, q.ticker IS NOT NULL AS has_price
FROM routed r LEFT JOIN quarter_means q ON q.ticker = r.ticker AND q.qe = r.report_date
