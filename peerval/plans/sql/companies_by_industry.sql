SELECT ticker, company_id, company_name, industry_id FROM companies WHERE industry_id = 103
