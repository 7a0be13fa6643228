SELECT group_id, CAST(pos - 1 AS INTEGER) AS position, piece AS ticker
FROM (
  SELECT group_id, unnest(string_split(replace(watchlist, ' ', ''), ',')) AS piece,
    unnest(generate_series(1, len(string_split(replace(watchlist, ' ', ''), ',')))) AS pos
  FROM peer_groups WHERE watchlist IS NOT NULL
)
