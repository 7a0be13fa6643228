-- with: current_statements statement_families
SELECT c.* FROM current_statements c JOIN statement_families f ON f.ticker = c.ticker AND f.family = c.family
