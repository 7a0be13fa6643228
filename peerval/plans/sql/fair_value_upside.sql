-- with: upsides
SELECT * FROM upsides
