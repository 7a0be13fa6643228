-- with: hit_rates
SELECT return_window, horizon, kind, count(*) AS combinations, sum(n) AS n, sum(under) AS under,
  sum(over) AS over, (sum(under) + sum(over)) / sum(n) AS hit_rate
FROM (SELECT *, CASE WHEN peer = '00 Wtd Peers' THEN 'weighted' ELSE 'single' END AS kind FROM hit_rates)
GROUP BY return_window, horizon, kind
