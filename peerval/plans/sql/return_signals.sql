-- with: return_scores
SELECT * FROM return_scores
