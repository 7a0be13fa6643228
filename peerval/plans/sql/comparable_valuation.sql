-- with: comparables
SELECT * FROM comparables
