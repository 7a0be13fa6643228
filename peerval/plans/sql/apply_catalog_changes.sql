WITH ch AS (SELECT *, lower(op) AS lop FROM group_changes)
SELECT b.group_id, coalesce(u.user_id, b.user_id) AS user_id, coalesce(u.name, b.name) AS name,
  coalesce(u.years_requested, b.years_requested) AS years_requested, b.watchlist, b.created_at
FROM peer_groups b
LEFT JOIN (SELECT * FROM ch WHERE lop = 'update') u ON u.id = b.group_id
WHERE b.group_id NOT IN (SELECT id FROM ch WHERE lop = 'delete' AND id IS NOT NULL)
UNION ALL
SELECT (SELECT coalesce(max(group_id), 0) FROM peer_groups) + row_number() OVER (ORDER BY change_id),
  user_id, name, years_requested, NULL, changed_at
FROM ch WHERE lop = 'insert'
