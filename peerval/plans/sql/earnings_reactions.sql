-- with: statement_families current_prices
SELECT r.ticker, r.report_date, r.announced, r.eps, e.expected_eps, r.eps - e.expected_eps AS surprise,
  (SELECT arg_min(close, price_date) FROM current_prices p WHERE p.ticker = r.ticker AND price_date > announced)
    / (SELECT arg_max(close, price_date) FROM current_prices p WHERE p.ticker = r.ticker AND price_date < announced) - 1 AS reaction,
  CASE WHEN EXISTS (SELECT 1 FROM current_prices p WHERE p.ticker = r.ticker AND price_date >= announced + 90) THEN
    (SELECT arg_max(close, price_date) / arg_min(close, price_date) FROM current_prices p
     WHERE p.ticker = r.ticker AND price_date > announced AND price_date <= announced + 90) - 1 END AS drift
FROM (
  SELECT s.ticker, s.report_date, coalesce(s.publish_date, s.restated_date) AS announced,
    s.net_income / nullif(s.shares_diluted, 0) AS eps
  FROM income_statements s JOIN statement_families f ON f.ticker = s.ticker AND f.family = s.family
  QUALIFY row_number() OVER (PARTITION BY s.ticker, s.report_date ORDER BY s.restated_date) = 1
) r
LEFT JOIN LATERAL (
  SELECT avg(eps) AS expected_eps FROM (
    SELECT arg_max(h.eps, h.forecast_date) AS eps FROM forecast_history h
    WHERE h.ticker = r.ticker AND h.report_date = r.report_date AND h.eps IS NOT NULL AND h.forecast_date < r.announced
    GROUP BY h.group_id
  )
) e ON true
