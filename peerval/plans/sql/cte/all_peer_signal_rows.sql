-- with: pair_signals weighted_signals
SELECT * FROM pair_signals UNION ALL SELECT * FROM weighted_signals
