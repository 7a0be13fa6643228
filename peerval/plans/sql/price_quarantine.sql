SELECT *,
  CASE WHEN close IS NULL THEN 'close_null'
       WHEN isnan(close) THEN 'close_nan'
       ELSE 'close_not_positive' END AS reason
FROM daily_prices
WHERE close IS NULL OR isnan(close) OR close <= 0
