SELECT ticker, price_date, close, split,
  product(coalesce(split * (close + coalesce(dividend, 0)) / before, 1)) OVER (PARTITION BY ticker ORDER BY price_date) AS total_return
FROM (
  SELECT *, CASE WHEN (ratio >= 1.25 OR ratio <= 0.8) AND abs(close * ratio - before) <= 0.1 * before THEN ratio ELSE 1.0 END AS split
  FROM (
    SELECT *, lag(close) OVER w AS before,
      CASE WHEN shares_outstanding > 0 AND NOT isnan(shares_outstanding) THEN shares_outstanding END
        / lag(CASE WHEN shares_outstanding > 0 AND NOT isnan(shares_outstanding) THEN shares_outstanding END) OVER w AS ratio
    FROM (
      SELECT p.*, row_number() OVER (PARTITION BY ticker, price_date ORDER BY loaded_at DESC, load_id DESC) AS rn
      FROM (SELECT DISTINCT ticker, price_date, load_id, loaded_at, close, dividend, shares_outstanding FROM daily_prices
        WHERE close > 0 AND NOT isnan(close)) p
    ) WHERE rn = 1
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
  )
)
