-- with: quarter_last_ratios
SELECT * FROM quarter_last_ratios
