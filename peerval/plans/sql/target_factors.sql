-- with: target_factor_rows
SELECT * FROM target_factor_rows
