SELECT r.ticker, c.ticker IS NOT NULL AS found, c.company_id, c.company_name, c.industry_id
FROM (SELECT DISTINCT ticker FROM roster) r LEFT JOIN companies c ON c.ticker = r.ticker
