-- with: target_members horizons fair_values current_prices
SELECT t.group_id, t.ticker AS target, h.horizon, lp.price_date, lp.price, f.fv_ttm,
  f.fv_ttm / nullif(lp.price, 0) - 1 AS upside
FROM target_members t CROSS JOIN horizons h
LEFT JOIN (
  SELECT ticker, max(price_date) AS price_date, arg_max(close, price_date) AS price
  FROM current_prices WHERE price_date <= DATE '2026-01-15' GROUP BY ticker
) lp ON lp.ticker = t.ticker
LEFT JOIN fair_values f ON f.group_id = t.group_id AND f.target = t.ticker AND f.horizon = h.horizon
  AND f.quarter = DATE '2025-12-31'
