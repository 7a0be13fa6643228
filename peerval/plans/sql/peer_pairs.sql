-- with: pairs
SELECT * FROM pairs
