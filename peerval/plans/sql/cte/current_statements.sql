-- with: statement_versions
SELECT ticker, family, report_date, revenue, net_income, shares_diluted,
  net_income / nullif(shares_diluted, 0) AS eps,
  CAST(n - 1 AS INTEGER) AS restatements
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY ticker, family, report_date ORDER BY restated_date DESC) AS rn,
    count(*) OVER (PARTITION BY ticker, family, report_date) AS n
  FROM statement_versions
) WHERE rn = 1
