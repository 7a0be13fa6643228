-- with: current_breaking
SELECT * FROM current_breaking
