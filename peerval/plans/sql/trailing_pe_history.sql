-- with: trailing_pes
SELECT * FROM trailing_pes
