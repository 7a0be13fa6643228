-- with: statement_families
SELECT * FROM statement_families
