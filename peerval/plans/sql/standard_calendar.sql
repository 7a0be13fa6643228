-- with: calendar_flags
SELECT * FROM calendar_flags
