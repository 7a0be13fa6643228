-- with: pair_signals
SELECT * FROM pair_signals
