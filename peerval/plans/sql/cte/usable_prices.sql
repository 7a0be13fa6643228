SELECT DISTINCT ticker, price_date, load_id, loaded_at, close, dividend
FROM daily_prices
WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
