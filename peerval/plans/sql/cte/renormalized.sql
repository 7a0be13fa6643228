-- with: pair_signals pairs
SELECT s.group_id, s.target, s.horizon, s.report_date,
  CASE WHEN sum(p.weight_score * s.k) / sum(p.weight_score)
    < sum(p.weight_score * s.trailing_mean) / sum(p.weight_score) THEN 1 ELSE -1 END AS signal
FROM pair_signals s JOIN pairs p ON p.group_id = s.group_id AND p.target = s.target AND p.peer = s.peer
WHERE s.trailing_mean IS NOT NULL AND p.weight_score IS NOT NULL
GROUP BY s.group_id, s.target, s.horizon, s.report_date HAVING sum(p.weight_score) <> 0
