-- with: pair_signals pairs
SELECT group_id, target, peer, horizon, report_date, k, trailing_mean,
  CAST(CASE WHEN k IS NULL OR trailing_mean IS NULL THEN NULL WHEN k < trailing_mean THEN 1 ELSE -1 END AS INTEGER) AS signal
FROM (
  SELECT s.group_id, s.target, '00 Wtd Peers' AS peer, s.horizon, s.report_date,
    sum(p.weight_score * s.k) / nullif(sum(p.weight_score), 0) AS k,
    CASE WHEN count(s.trailing_mean) > 0 THEN
      sum(p.weight_score * s.trailing_mean) FILTER (WHERE s.trailing_mean IS NOT NULL) / nullif(sum(p.weight_score), 0)
    END AS trailing_mean
  FROM pair_signals s JOIN pairs p ON p.group_id = s.group_id AND p.target = s.target AND p.peer = s.peer
  GROUP BY s.group_id, s.target, s.horizon, s.report_date
)
