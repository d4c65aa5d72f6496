SELECT *,
       CASE WHEN payload IS NULL THEN 'failed'
            WHEN NOT json_valid(payload) THEN 'malformed'
            WHEN json_type(series) IS DISTINCT FROM 'OBJECT' THEN 'no_series'
            WHEN len(json_keys(series)) = 0 THEN 'empty_series'
            ELSE 'ok' END AS status
FROM (
  SELECT *, (CASE WHEN json_valid(payload) THEN payload END) -> '$."Time Series (Daily)"' AS series
  FROM quote_payloads)
