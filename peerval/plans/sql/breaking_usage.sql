-- with: breaking_use
SELECT * FROM breaking_use
