-- with: hit_rates
SELECT * FROM hit_rates
