-- with: current_prices
SELECT ticker, last_day(make_date(year(price_date), quarter(price_date) * 3, 1)) AS qe,
  avg(close) AS close, avg(dividend) AS dividend
FROM current_prices GROUP BY ALL
