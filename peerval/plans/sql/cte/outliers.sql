-- with: k_values
SELECT group_id, target, peer, basis, report_date, k, z, coalesce(z <= 2, false) AS kept FROM (
  SELECT *, abs(x - avg(x) OVER w) / nullif(stddev_pop(x) OVER w, 0) AS z FROM (
    SELECT group_id, target, peer, v.basis, report_date,
      CASE WHEN v.basis = 'qtr' THEN k_qtr ELSE k_ttm END AS k,
      CAST(trunc(CASE WHEN v.basis = 'qtr' THEN k_qtr ELSE k_ttm END * 10000) AS BIGINT) AS x
    FROM k_values CROSS JOIN (VALUES ('qtr'), ('ttm')) v(basis)
  ) WHERE k IS NOT NULL
  WINDOW w AS (PARTITION BY group_id, target, peer, basis)
)
