-- with: admission
SELECT t.group_id, t.ticker AS target, p.ticker AS peer, p.weight_score,
  p.weight_score / nullif(sum(p.weight_score) OVER (PARTITION BY t.group_id, t.ticker), 0) AS weight
FROM admission t JOIN admission p ON p.group_id = t.group_id AND p.status = 'admitted' AND p.ticker <> t.ticker
WHERE t.is_target
