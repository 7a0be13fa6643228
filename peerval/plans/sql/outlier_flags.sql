-- with: outliers
SELECT * FROM outliers
