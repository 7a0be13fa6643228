SELECT response_id, ticker,
  CASE WHEN status = 200 AND json_valid(body)
    THEN TRY_CAST(json_extract_string(body, '$.data.id') AS BIGINT) END AS symbol_id
FROM api_responses WHERE endpoint = 'symbol'
