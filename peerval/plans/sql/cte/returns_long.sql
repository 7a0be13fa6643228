-- with: target_bases
SELECT group_id, ticker, '01 Year' AS return_window, report_date,
  CASE WHEN count(price) OVER f1 = 4 THEN
    CASE WHEN isfinite(pow((lead(price, 3) OVER o + sum(dividend) OVER f1) / nullif(price, 0), 1.0 / 1) - 1)
      THEN pow((lead(price, 3) OVER o + sum(dividend) OVER f1) / nullif(price, 0), 1.0 / 1) - 1 END END AS aroi
FROM target_bases
WINDOW o AS (PARTITION BY group_id, ticker ORDER BY report_date),
  f1 AS (PARTITION BY group_id, ticker ORDER BY report_date ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
UNION ALL
SELECT group_id, ticker, '03 Year' AS return_window, report_date,
  CASE WHEN count(price) OVER f3 = 12 THEN
    CASE WHEN isfinite(pow((lead(price, 11) OVER o + sum(dividend) OVER f3) / nullif(price, 0), 1.0 / 3) - 1)
      THEN pow((lead(price, 11) OVER o + sum(dividend) OVER f3) / nullif(price, 0), 1.0 / 3) - 1 END END AS aroi
FROM target_bases
WINDOW o AS (PARTITION BY group_id, ticker ORDER BY report_date),
  f3 AS (PARTITION BY group_id, ticker ORDER BY report_date ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING)
UNION ALL
SELECT group_id, ticker, '05 Year' AS return_window, report_date,
  CASE WHEN count(price) OVER f5 = 20 THEN
    CASE WHEN isfinite(pow((lead(price, 19) OVER o + sum(dividend) OVER f5) / nullif(price, 0), 1.0 / 5) - 1)
      THEN pow((lead(price, 19) OVER o + sum(dividend) OVER f5) / nullif(price, 0), 1.0 / 5) - 1 END END AS aroi
FROM target_bases
WINDOW o AS (PARTITION BY group_id, ticker ORDER BY report_date),
  f5 AS (PARTITION BY group_id, ticker ORDER BY report_date ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
UNION ALL
SELECT group_id, ticker, '10 Year' AS return_window, report_date,
  CASE WHEN count(price) OVER f10 = 40 THEN
    CASE WHEN isfinite(pow((lead(price, 39) OVER o + sum(dividend) OVER f10) / nullif(price, 0), 1.0 / 10) - 1)
      THEN pow((lead(price, 39) OVER o + sum(dividend) OVER f10) / nullif(price, 0), 1.0 / 10) - 1 END END AS aroi
FROM target_bases
WINDOW o AS (PARTITION BY group_id, ticker ORDER BY report_date),
  f10 AS (PARTITION BY group_id, ticker ORDER BY report_date ROWS BETWEEN CURRENT ROW AND 39 FOLLOWING)
UNION ALL
SELECT group_id, ticker, 'Max Year', report_date,
  CASE WHEN row_number() OVER o = 1 AND count(price) OVER a = count(*) OVER a THEN
    CASE WHEN isfinite(pow((last_value(price) OVER a + sum(dividend) OVER a) / nullif(price, 0), 1.0 / (count(*) OVER a / 4.0)) - 1)
      THEN pow((last_value(price) OVER a + sum(dividend) OVER a) / nullif(price, 0), 1.0 / (count(*) OVER a / 4.0)) - 1 END END
FROM target_bases
WINDOW o AS (PARTITION BY group_id, ticker ORDER BY report_date),
  a AS (PARTITION BY group_id, ticker ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
