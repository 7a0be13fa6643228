-- with: watchlist_tickers current_prices
SELECT w.group_id, w.ticker, p.price_date, p.close, p.dividend
FROM (SELECT DISTINCT group_id, ticker FROM watchlist_tickers) w JOIN current_prices p ON p.ticker = w.ticker
