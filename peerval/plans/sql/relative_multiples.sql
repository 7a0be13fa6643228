-- with: k_values
SELECT * FROM k_values
