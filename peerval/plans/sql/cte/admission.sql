-- with: statement_families calendar_flags span
SELECT m.group_id, m.ticker, x.status, m.weight_score, m.evaluate,
  x.status = 'admitted' AND coalesce(lower(m.evaluate) IN ('y', 'yes'), false) AS is_target,
  CASE WHEN x.status = 'admitted' THEN c.company_name END AS company_name,
  CASE WHEN x.status = 'admitted' THEN c.industry_id END AS industry_id,
  CASE WHEN x.status = 'admitted' THEN f.family END AS family,
  CASE WHEN x.status = 'admitted' THEN s.first_report_date END AS first_report_date,
  CASE WHEN x.status = 'admitted' THEN s.last_report_date END AS last_report_date,
  CASE WHEN x.status = 'admitted' THEN s.years_available END AS years_available
FROM (SELECT DISTINCT group_id, ticker, weight_score, evaluate FROM roster) m
LEFT JOIN companies c ON c.ticker = m.ticker
LEFT JOIN statement_families f ON f.ticker = m.ticker
LEFT JOIN calendar_flags k ON k.ticker = m.ticker
LEFT JOIN span s ON s.ticker = m.ticker
CROSS JOIN LATERAL (SELECT CASE
    WHEN c.ticker IS NULL THEN 'unknown_company'
    WHEN f.family IS NULL THEN 'no_financials'
    WHEN NOT coalesce(k.is_standard, false) THEN 'nonstandard_calendar'
    ELSE 'admitted' END AS status) x
