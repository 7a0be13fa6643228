-- with: admission
SELECT * FROM admission
