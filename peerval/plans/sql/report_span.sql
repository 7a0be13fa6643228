-- with: span
SELECT * FROM span
