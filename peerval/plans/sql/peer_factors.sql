-- with: peer_factor_rows
SELECT * FROM peer_factor_rows
