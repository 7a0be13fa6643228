WITH ch AS (SELECT change_id, lower(op) AS op, id FROM group_changes),
gone AS (SELECT id, min(change_id) AS at FROM ch WHERE op = 'delete' GROUP BY id)
SELECT c.change_id, c.op,
  CASE WHEN c.op = 'insert' THEN (SELECT coalesce(max(group_id), 0) FROM peer_groups)
    + (SELECT count(*) FROM ch i WHERE i.op = 'insert' AND i.change_id <= c.change_id) ELSE c.id END AS group_id,
  CASE WHEN c.op = 'insert' THEN 1
    WHEN c.op IN ('update', 'delete') AND c.id IN (SELECT group_id FROM peer_groups)
      AND (g.at IS NULL OR g.at >= c.change_id) THEN 1 ELSE 0 END AS affected
FROM ch c LEFT JOIN gone g ON g.id = c.id
