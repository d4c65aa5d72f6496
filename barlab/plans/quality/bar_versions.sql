-- uses: typed_rows
WITH marked AS (
  SELECT *, (open, high, low, close, volume, 1)
            IS DISTINCT FROM lag((open, high, low, close, volume, 1)) OVER w AS differs
  FROM (SELECT DISTINCT * FROM typed_rows WHERE date IS NOT NULL)
  WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at, fetch_id)
), numbered AS (
  SELECT *, count(*) FILTER (differs)
            OVER (PARTITION BY symbol, date ORDER BY fetched_at, fetch_id) AS version
  FROM marked)
SELECT symbol, date, version, open, high, low, close, volume,
       count(*) AS deliveries, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY symbol, date ORDER BY version) AS valid_to
FROM numbered
GROUP BY symbol, date, version, open, high, low, close, volume
