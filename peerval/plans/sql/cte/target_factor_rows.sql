-- with: peer_factor_rows
SELECT group_id, target, horizon, basis,
  coalesce(sum(weight * factor) FILTER (WHERE weight IS NOT NULL AND factor IS NOT NULL), 0) AS factor,
  coalesce(sum(weight) FILTER (WHERE weight IS NOT NULL AND factor IS NOT NULL), 0) AS weight_covered
FROM peer_factor_rows GROUP BY group_id, target, horizon, basis
