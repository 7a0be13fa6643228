-- with: admission
SELECT group_id, ticker, evaluate FROM admission WHERE is_target
