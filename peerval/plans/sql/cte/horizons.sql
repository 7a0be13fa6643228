SELECT * FROM (VALUES ('00 year', 0), ('01 year', 1), ('02 year', 2), ('03 year', 3), ('04 year', 4),
  ('05 year', 5), ('06 year', 6), ('07 year', 7), ('08 year', 8), ('09 year', 9), ('10 year', 10),
  ('max year', NULL)) t(horizon, n)
