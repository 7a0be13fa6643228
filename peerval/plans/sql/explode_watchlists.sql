-- with: watchlist_tickers
SELECT * FROM watchlist_tickers
