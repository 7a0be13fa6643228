SELECT ticker, family, report_date, CAST(count(*) AS INTEGER) AS versions,
  arg_min(net_income, restated_date) AS first_net_income,
  arg_max(net_income, restated_date) AS latest_net_income,
  arg_max(net_income, restated_date) / nullif(arg_min(net_income, restated_date), 0) - 1 AS change
FROM (SELECT DISTINCT ticker, family, report_date, restated_date, net_income FROM income_statements)
GROUP BY ticker, family, report_date HAVING count(*) > 1
