-- with: routed
SELECT * FROM routed
