SELECT i.group_id, g.group_id IS NOT NULL AS found, g.user_id, g.name, g.years_requested,
  coalesce(m.members, 0) AS members
FROM (SELECT group_id FROM peer_groups UNION SELECT group_id FROM roster) i
LEFT JOIN peer_groups g ON g.group_id = i.group_id
LEFT JOIN (SELECT group_id, count(DISTINCT ticker) AS members FROM roster GROUP BY group_id) m ON m.group_id = i.group_id
