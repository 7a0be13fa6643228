-- with: statement_versions statement_families current_prices
SELECT p.ticker, p.price_date, p.close, e.report_date, e.ttm_eps, p.close / nullif(e.ttm_eps, 0) AS pe
FROM (SELECT p.* FROM current_prices p JOIN statement_families f ON f.ticker = p.ticker) p
ASOF LEFT JOIN (
  SELECT ticker, day, max(report_date) AS report_date, CASE WHEN count(eps) = 4 THEN sum(eps) END AS ttm_eps
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY report_date DESC) AS place
    FROM (
      SELECT d.ticker, d.day, v.report_date, v.net_income / nullif(v.shares_diluted, 0) AS eps
      FROM (SELECT DISTINCT v.ticker, v.family, v.restated_date AS day FROM statement_versions v
            JOIN statement_families f ON f.ticker = v.ticker AND f.family = v.family) d
      JOIN statement_versions v ON v.ticker = d.ticker AND v.family = d.family AND v.restated_date <= d.day
      QUALIFY row_number() OVER (PARTITION BY d.ticker, d.day, v.report_date ORDER BY v.restated_date DESC) = 1
    )
  ) WHERE place <= 4 GROUP BY ticker, day
) e ON e.ticker = p.ticker AND e.day <= p.price_date
