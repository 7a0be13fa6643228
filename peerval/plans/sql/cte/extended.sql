-- with: coverage bases
SELECT group_id, ticker, report_date, eps, revenue, dividend, ttm_eps, ttm_revenue, ttm_dividend, is_actual FROM (
  SELECT s.*,
    CASE WHEN count(eps) OVER w = 4 THEN sum(eps) OVER w END AS ttm_eps,
    CASE WHEN count(revenue) OVER w = 4 THEN sum(revenue) OVER w END AS ttm_revenue,
    CASE WHEN count(dividend) OVER w = 4 THEN sum(dividend) OVER w END AS ttm_dividend,
    row_number() OVER (PARTITION BY group_id, ticker ORDER BY report_date) AS pos
  FROM (
    SELECT d.group_id, d.ticker, d.report_date,
      coalesce(b.eps, f.eps) AS eps,
      coalesce(b.revenue, f.revenue_millions * 1000000) AS revenue,
      coalesce(b.dividend, f.dividend) AS dividend,
      b.ticker IS NOT NULL AS is_actual
    FROM (
      SELECT group_id, ticker, report_date FROM (
        SELECT b.group_id, b.ticker, b.report_date,
          row_number() OVER (PARTITION BY b.group_id, b.ticker ORDER BY b.report_date DESC) AS rn
        FROM bases b JOIN coverage u ON u.group_id = b.group_id AND u.ticker = b.ticker AND u.usable
      ) WHERE rn <= 3
      UNION
      SELECT f.group_id, f.ticker, f.report_date
      FROM forecasts f JOIN coverage u ON u.group_id = f.group_id AND u.ticker = f.ticker AND u.usable
    ) d
    LEFT JOIN bases b ON b.group_id = d.group_id AND b.ticker = d.ticker AND b.report_date = d.report_date
    LEFT JOIN forecasts f ON f.group_id = d.group_id AND f.ticker = d.ticker AND f.report_date = d.report_date
  ) s
  WINDOW w AS (PARTITION BY group_id, ticker ORDER BY report_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
) WHERE pos > 3
