SELECT DISTINCT ticker, price_date,
  CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap,
  CASE WHEN NOT isnan(pe_ttm) THEN pe_ttm END AS pe_ttm,
  CASE WHEN NOT isnan(ps_ttm) THEN ps_ttm END AS ps_ttm,
  CASE WHEN NOT isnan(pb) THEN pb END AS pb,
  CASE WHEN NOT isnan(ev_to_ebitda) THEN ev_to_ebitda END AS ev_to_ebitda
FROM daily_ratios
