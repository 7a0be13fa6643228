SELECT *, 'unknown_family' AS reason
FROM income_statements
WHERE family NOT IN ('normal', 'bank', 'insurance')
