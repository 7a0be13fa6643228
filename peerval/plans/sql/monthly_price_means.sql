-- with: current_prices
SELECT c.ticker, c.me AS month_end, b.close, b.dividend
FROM (
  SELECT ticker, last_day(CAST(unnest(generate_series(
      CAST(date_trunc('month', min(price_date)) AS TIMESTAMP),
      CAST(date_trunc('month', max(price_date)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS me
  FROM current_prices GROUP BY ticker
) c LEFT JOIN (
  SELECT ticker, last_day(price_date) AS me, avg(close) AS close, avg(dividend) AS dividend
  FROM current_prices GROUP BY ALL
) b ON b.ticker = c.ticker AND b.me = c.me
