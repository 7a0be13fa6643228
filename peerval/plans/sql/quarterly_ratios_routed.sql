-- with: statement_families
SELECT q.* FROM quarterly_ratios q JOIN statement_families f ON f.ticker = q.ticker AND f.family = q.family
