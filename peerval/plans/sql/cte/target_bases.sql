-- with: bases target_members
SELECT b.* FROM bases b JOIN target_members t ON t.group_id = b.group_id AND t.ticker = b.ticker
