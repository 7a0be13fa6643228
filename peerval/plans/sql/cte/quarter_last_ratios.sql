WITH r AS (
  SELECT DISTINCT ticker, price_date,
    CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap,
    CASE WHEN NOT isnan(pe_ttm) THEN pe_ttm END AS pe_ttm,
    CASE WHEN NOT isnan(ps_ttm) THEN ps_ttm END AS ps_ttm,
    CASE WHEN NOT isnan(pb) THEN pb END AS pb,
    CASE WHEN NOT isnan(ev_to_ebitda) THEN ev_to_ebitda END AS ev_to_ebitda,
    last_day(make_date(year(price_date), quarter(price_date) * 3, 1)) AS qe
  FROM daily_ratios
), b AS (
  SELECT ticker, qe,
    arg_max(market_cap, price_date) FILTER (WHERE market_cap IS NOT NULL) AS market_cap,
    arg_max(pe_ttm, price_date) FILTER (WHERE pe_ttm IS NOT NULL) AS pe_ttm,
    arg_max(ps_ttm, price_date) FILTER (WHERE ps_ttm IS NOT NULL) AS ps_ttm,
    arg_max(pb, price_date) FILTER (WHERE pb IS NOT NULL) AS pb,
    arg_max(ev_to_ebitda, price_date) FILTER (WHERE ev_to_ebitda IS NOT NULL) AS ev_to_ebitda
  FROM r GROUP BY ticker, qe
)
SELECT c.ticker, c.qe AS quarter_end, b.market_cap, b.pe_ttm, b.ps_ttm, b.pb, b.ev_to_ebitda
FROM (
  SELECT ticker, last_day(CAST(unnest(generate_series(
      CAST(date_trunc('month', min(qe)) AS TIMESTAMP),
      CAST(date_trunc('month', max(qe)) AS TIMESTAMP), INTERVAL 3 MONTH)) AS DATE)) AS qe
  FROM b GROUP BY ticker
) c LEFT JOIN b ON b.ticker = c.ticker AND b.qe = c.qe
