-- with: mean_pes
SELECT * FROM mean_pes
