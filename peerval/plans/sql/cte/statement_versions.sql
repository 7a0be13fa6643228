SELECT DISTINCT ticker, family, report_date, restated_date, revenue, net_income, shares_diluted
FROM income_statements
WHERE family IN ('normal', 'bank', 'insurance')
