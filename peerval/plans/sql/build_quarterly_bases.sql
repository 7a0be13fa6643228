-- with: bases
SELECT * FROM bases
