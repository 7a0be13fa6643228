-- with: bases
SELECT c.group_id, c.ticker, l.last_bases_date, l.nq AS next_quarter,
  coalesce(EXISTS (SELECT 1 FROM forecasts x WHERE x.group_id = c.group_id AND x.ticker = c.ticker
                   AND x.report_date = l.nq), false) AS usable,
  c.forecast_quarters
FROM (SELECT group_id, ticker, CAST(count(*) AS INTEGER) AS forecast_quarters FROM forecasts GROUP BY ALL) c
LEFT JOIN (
  SELECT group_id, ticker, max(report_date) AS last_bases_date,
    last_day(make_date(year(max(report_date) + 1), quarter(max(report_date) + 1) * 3, 1)) AS nq
  FROM bases GROUP BY ALL
) l ON l.group_id = c.group_id AND l.ticker = c.ticker
