-- with: admission
SELECT u.group_id, u.ticker, s.suggestion, CAST(s.distance AS INTEGER) AS distance,
  CASE WHEN s.suggestion IS NOT NULL THEN EXISTS (SELECT 1 FROM roster r WHERE r.group_id = u.group_id AND r.ticker = s.suggestion) END AS already_member
FROM (SELECT DISTINCT group_id, ticker FROM admission WHERE status = 'unknown_company') u
LEFT JOIN (
  SELECT *, min(distance) OVER (PARTITION BY ticker) AS least FROM (
    SELECT DISTINCT a.ticker, c.ticker AS suggestion,
      levenshtein(upper(regexp_replace(a.ticker, '\s', '', 'g')), upper(regexp_replace(c.ticker, '\s', '', 'g'))) AS distance
    FROM admission a CROSS JOIN companies c WHERE a.status = 'unknown_company'
  )
) s ON s.ticker = u.ticker AND s.distance = s.least AND s.distance <= 1
