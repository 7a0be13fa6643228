-- with: returns_long
SELECT * FROM returns_long
