-- with: current_statements
SELECT * FROM current_statements
