-- uses: decoded_responses
SELECT fetch_id, symbol, fetched_at, entry_number::INTEGER AS entry_number, date_text,
       entry ->> '$."1. open"' AS open_text, entry ->> '$."2. high"' AS high_text,
       entry ->> '$."3. low"' AS low_text, entry ->> '$."4. close"' AS close_text,
       entry ->> '$."5. volume"' AS volume_text
FROM (
  SELECT fetch_id, symbol, fetched_at, unnest(range(len(json_keys(series)))) AS entry_number,
         unnest(json_keys(series)) AS date_text, unnest(json_extract(series, '$.*')) AS entry
  FROM decoded_responses
  WHERE status = 'ok')
