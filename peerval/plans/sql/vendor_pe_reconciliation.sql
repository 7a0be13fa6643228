-- with: trailing_pes quarter_last_ratios
SELECT v.ticker, v.quarter_end, v.pe_ttm AS vendor_pe, t.ttm_pe AS computed_pe,
  CASE WHEN isfinite(t.ttm_pe) AND isfinite(v.pe_ttm) THEN t.ttm_pe / nullif(v.pe_ttm, 0) - 1 END AS rel_diff
FROM quarter_last_ratios v JOIN trailing_pes t ON t.ticker = v.ticker AND t.report_date = v.quarter_end
