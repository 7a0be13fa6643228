-- with: quarter_buckets
SELECT c.ticker, c.qe, b.close, b.dividend
FROM (
  SELECT ticker, last_day(CAST(unnest(generate_series(
      CAST(date_trunc('month', min(qe)) AS TIMESTAMP),
      CAST(date_trunc('month', max(qe)) AS TIMESTAMP), INTERVAL 3 MONTH)) AS DATE)) AS qe
  FROM quarter_buckets GROUP BY ticker
) c LEFT JOIN quarter_buckets b ON b.ticker = c.ticker AND b.qe = c.qe
