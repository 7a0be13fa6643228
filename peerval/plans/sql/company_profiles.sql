SELECT c.ticker, c.company_id, c.company_name, c.industry_id, i.sector, i.industry
FROM companies c LEFT JOIN industries i ON i.industry_id = c.industry_id
