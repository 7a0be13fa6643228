-- with: fair_values
SELECT * FROM fair_values
