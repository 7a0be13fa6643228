-- with: usable_prices
SELECT ticker, price_date, close, dividend, load_id, CAST(n - 1 AS INTEGER) AS revisions
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY ticker, price_date ORDER BY loaded_at DESC, load_id DESC) AS rn,
    count(*) OVER (PARTITION BY ticker, price_date) AS n
  FROM usable_prices
) WHERE rn = 1
