-- with: admission current_prices
SELECT p.ticker, p.price_date, p.close, p.dividend
FROM current_prices p
WHERE p.ticker IN (SELECT ticker FROM admission WHERE status = 'admitted')
