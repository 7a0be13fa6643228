-- with: valuation_qtrs
SELECT * FROM valuation_qtrs
