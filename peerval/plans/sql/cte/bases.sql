-- with: history_rows current_breaking quarter_means
SELECT *, price / nullif(eps, 0) / 4 AS qtr_pe, price / nullif(ttm_eps, 0) AS ttm_pe FROM (
  SELECT group_id, ticker, report_date, price, eps, revenue, dividend,
    CASE WHEN count(eps) OVER w = 4 THEN sum(eps) OVER w END AS ttm_eps,
    CASE WHEN count(revenue) OVER w = 4 THEN sum(revenue) OVER w END AS ttm_revenue,
    CASE WHEN count(dividend) OVER w = 4 THEN sum(dividend) OVER w END AS ttm_dividend,
    is_breaking
  FROM (
    SELECT group_id, ticker, report_date, price, eps, revenue, coalesce(bdiv, 0) AS dividend, false AS is_breaking FROM history_rows
    UNION ALL
    SELECT k.group_id, k.ticker, k.nq, q.close, b.eps, b.revenue, coalesce(b.dividend, 0), true
    FROM (
      SELECT group_id, ticker,
        last_day(make_date(year(report_date + 1), quarter(report_date + 1) * 3, 1)) AS nq
      FROM history_rows WHERE rn = 1
    ) k
    JOIN current_breaking b ON b.group_id = k.group_id AND b.ticker = k.ticker AND b.report_date = k.nq
    JOIN quarter_means q ON q.ticker = k.ticker AND q.qe = k.nq
  )
  WINDOW w AS (PARTITION BY group_id, ticker ORDER BY report_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
