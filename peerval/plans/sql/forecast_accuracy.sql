-- with: routed
SELECT group_id, ticker, quarters_ahead, count(*) AS n, avg(e) AS mean_error, avg(abs(e)) AS mean_abs_error
FROM (
  SELECT f.group_id, f.ticker, f.quarters_ahead, f.eps - r.eps AS e
  FROM (
    SELECT *, date_diff('quarter', forecast_date, report_date) AS quarters_ahead FROM forecast_history
    WHERE eps IS NOT NULL AND forecast_date <= report_date
    QUALIFY row_number() OVER (PARTITION BY group_id, ticker, report_date, date_diff('quarter', forecast_date, report_date)
                               ORDER BY forecast_date DESC, eps DESC) = 1
  ) f JOIN routed r ON r.ticker = f.ticker AND r.report_date = f.report_date AND r.eps IS NOT NULL
) GROUP BY ALL
