-- with: admission target_members pairs coverage breaking_use
SELECT g.group_id,
  (SELECT count(*) FROM admission a WHERE a.group_id = g.group_id) AS members,
  (SELECT count(*) FROM admission a WHERE a.group_id = g.group_id AND a.status = 'admitted') AS admitted,
  (SELECT count(*) FROM admission a WHERE a.group_id = g.group_id AND a.status = 'unknown_company') AS unknown_company,
  (SELECT count(*) FROM admission a WHERE a.group_id = g.group_id AND a.status = 'no_financials') AS no_financials,
  (SELECT count(*) FROM admission a WHERE a.group_id = g.group_id AND a.status = 'nonstandard_calendar') AS nonstandard_calendar,
  (SELECT count(*) FROM target_members t WHERE t.group_id = g.group_id) AS targets,
  (SELECT count(*) FROM pairs p WHERE p.group_id = g.group_id) AS pairs,
  (SELECT count(*) FROM coverage c WHERE c.group_id = g.group_id AND c.usable) AS usable_forecasts,
  (SELECT count(*) FROM breaking_use b WHERE b.group_id = g.group_id AND b.used) AS breaking_used
FROM (SELECT DISTINCT group_id FROM roster) g
