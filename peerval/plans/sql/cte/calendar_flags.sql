-- with: routed
SELECT t.ticker, coalesce(s.std, false) AS is_standard
FROM (SELECT ticker FROM companies UNION SELECT ticker FROM income_statements) t
LEFT JOIN (
  SELECT ticker, bool_and(report_date = last_day(make_date(year(report_date), quarter(report_date) * 3, 1))) AS std
  FROM routed GROUP BY ticker
) s ON s.ticker = t.ticker
