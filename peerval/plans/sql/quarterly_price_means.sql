-- with: quarter_means
SELECT ticker, qe AS quarter_end, close, dividend FROM quarter_means
