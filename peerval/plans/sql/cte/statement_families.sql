SELECT ticker,
  CASE WHEN bool_or(family = 'normal') THEN 'normal'
       WHEN bool_or(family = 'bank') THEN 'bank'
       ELSE 'insurance' END AS family,
  CAST(count(DISTINCT family) AS INTEGER) AS families
FROM income_statements
WHERE family IN ('normal', 'bank', 'insurance')
GROUP BY ticker
