-- with: trailing_pes
SELECT c.industry_id, i.sector, count(*) AS tickers, avg(l.pe) AS mean_ttm_pe
FROM (SELECT ticker, arg_max(ttm_pe, report_date) FILTER (WHERE ttm_pe IS NOT NULL) AS pe FROM trailing_pes GROUP BY ticker) l
JOIN companies c ON c.ticker = l.ticker
LEFT JOIN industries i ON i.industry_id = c.industry_id
WHERE l.pe IS NOT NULL
GROUP BY c.industry_id, i.sector
