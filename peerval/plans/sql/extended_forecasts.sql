-- with: extended
SELECT * FROM extended
