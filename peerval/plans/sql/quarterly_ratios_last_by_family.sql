-- with: statement_families
SELECT c.ticker, c.family, c.qe AS quarter_end,
  (SELECT arg_max(gross_margin, report_date) FROM quarterly_ratios r WHERE r.ticker = c.ticker AND r.family = c.family
    AND date_trunc('quarter', r.report_date) = date_trunc('quarter', c.qe) AND gross_margin IS NOT NULL AND NOT isnan(gross_margin)) AS gross_margin,
  (SELECT arg_max(operating_margin, report_date) FROM quarterly_ratios r WHERE r.ticker = c.ticker AND r.family = c.family
    AND date_trunc('quarter', r.report_date) = date_trunc('quarter', c.qe) AND operating_margin IS NOT NULL AND NOT isnan(operating_margin)) AS operating_margin,
  (SELECT arg_max(net_margin, report_date) FROM quarterly_ratios r WHERE r.ticker = c.ticker AND r.family = c.family
    AND date_trunc('quarter', r.report_date) = date_trunc('quarter', c.qe) AND net_margin IS NOT NULL AND NOT isnan(net_margin)) AS net_margin,
  (SELECT arg_max(return_on_equity, report_date) FROM quarterly_ratios r WHERE r.ticker = c.ticker AND r.family = c.family
    AND date_trunc('quarter', r.report_date) = date_trunc('quarter', c.qe) AND return_on_equity IS NOT NULL AND NOT isnan(return_on_equity)) AS return_on_equity,
  (SELECT arg_max(debt_to_equity, report_date) FROM quarterly_ratios r WHERE r.ticker = c.ticker AND r.family = c.family
    AND date_trunc('quarter', r.report_date) = date_trunc('quarter', c.qe) AND debt_to_equity IS NOT NULL AND NOT isnan(debt_to_equity)) AS debt_to_equity,
  coalesce(f.family = c.family, false) AS is_own_family
FROM (
  SELECT ticker, family, CAST(unnest(generate_series(
    CAST(date_trunc('quarter', min(report_date)) AS TIMESTAMP),
    CAST(date_trunc('quarter', max(report_date)) AS TIMESTAMP), INTERVAL 3 MONTH)) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS qe
  FROM quarterly_ratios GROUP BY ticker, family
) c LEFT JOIN statement_families f ON f.ticker = c.ticker
