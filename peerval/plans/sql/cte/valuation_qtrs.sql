-- with: extended target_members
SELECT DISTINCT group_id, report_date AS quarter FROM extended WHERE group_id IN (SELECT group_id FROM target_members)
UNION
SELECT DISTINCT group_id, DATE '2025-12-31' FROM target_members
