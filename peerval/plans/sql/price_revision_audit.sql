WITH d AS (
  SELECT ticker, price_date, load_id, count(*) AS c, max(loaded_at) AS loaded_at, max(close) AS close
  FROM daily_prices GROUP BY ALL
), m AS (
  SELECT *, lag(load_id) OVER w IS NOT NULL AS seen, lag(close) OVER w AS prev
  FROM d WINDOW w AS (PARTITION BY ticker, price_date ORDER BY loaded_at, load_id)
)
SELECT load_id, min(loaded_at) AS loaded_at, sum(c) AS rows, sum(c - 1) AS copies,
  count(*) FILTER (WHERE NOT seen) AS new_keys,
  count(*) FILTER (WHERE seen AND close IS DISTINCT FROM prev) AS revised,
  count(*) FILTER (WHERE seen AND close IS NOT DISTINCT FROM prev) AS unchanged,
  avg(abs(close / prev - 1)) FILTER (WHERE seen AND close IS DISTINCT FROM prev AND close > 0 AND prev > 0
    AND NOT isnan(close) AND NOT isnan(prev)) AS mean_abs_change
FROM m GROUP BY load_id
