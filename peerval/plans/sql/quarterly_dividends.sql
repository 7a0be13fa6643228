-- with: current_prices
SELECT ticker, last_day(make_date(year(price_date), quarter(price_date) * 3, 1)) AS quarter_end,
  CAST(count(*) AS INTEGER) AS payments, avg(dividend) AS dividend_mean, sum(dividend) AS dividend_sum
FROM current_prices WHERE dividend IS NOT NULL GROUP BY ALL
