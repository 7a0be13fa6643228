-- with: coverage
SELECT * FROM coverage
