-- with: bases horizons
SELECT b.group_id, b.ticker, h.horizon, b.basis,
  CASE WHEN h.n = 0 THEN max(b.pe) FILTER (WHERE b.rn = 1)
       WHEN h.n IS NULL THEN avg(b.pe)
       ELSE avg(b.pe) FILTER (WHERE b.rn <= 4 * h.n) END AS mean_pe
FROM (
  SELECT group_id, ticker, v.basis, CASE WHEN v.basis = 'qtr' THEN qtr_pe ELSE ttm_pe END AS pe,
    row_number() OVER (PARTITION BY group_id, ticker, v.basis ORDER BY report_date DESC) AS rn
  FROM bases CROSS JOIN (VALUES ('qtr'), ('ttm')) v(basis)
) b CROSS JOIN horizons h
GROUP BY b.group_id, b.ticker, h.horizon, h.n, b.basis
