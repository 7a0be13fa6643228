-- with: target_members calendar_flags statement_families
, counts AS (
  SELECT ticker, word, count(*) AS n
  FROM (SELECT ticker, lower(unnest(regexp_extract_all(business_summary, '[\p{L}\p{Nd}]+'))) AS word
        FROM (SELECT DISTINCT ticker, business_summary FROM companies))
  GROUP BY ALL
),
weights AS (
  SELECT ticker, word, n * ln((SELECT count(DISTINCT ticker) FROM counts) / count(*) OVER (PARTITION BY word)) AS weight FROM counts
),
norms AS (SELECT ticker, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY ticker)
SELECT t.group_id, t.ticker AS target, s.suggestion, s.similarity,
  CAST(row_number() OVER (PARTITION BY t.group_id, t.ticker ORDER BY round(s.similarity, 12) DESC, s.suggestion) AS INTEGER) AS rank
FROM target_members t JOIN (
  SELECT a.ticker, b.ticker AS suggestion, sum(a.weight * b.weight) / any_value(x.norm * y.norm) AS similarity
  FROM weights a JOIN weights b ON b.word = a.word JOIN norms x ON x.ticker = a.ticker JOIN norms y ON y.ticker = b.ticker
  WHERE x.norm > 0 AND y.norm > 0 GROUP BY a.ticker, b.ticker
) s ON s.ticker = t.ticker AND s.similarity > 0
WHERE s.suggestion IN (SELECT ticker FROM calendar_flags WHERE is_standard)
  AND s.suggestion IN (SELECT ticker FROM statement_families)
  AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.group_id = t.group_id AND r.ticker = s.suggestion)
QUALIFY rank <= 10
