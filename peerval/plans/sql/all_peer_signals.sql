-- with: all_peer_signal_rows
SELECT * FROM all_peer_signal_rows
