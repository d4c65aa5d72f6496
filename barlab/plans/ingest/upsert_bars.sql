-- uses: tracked_bars landed_bars
WITH taken AS (
  SELECT i.* EXCLUDE (fetch_id),
         CASE WHEN s.symbol IS NULL THEN 'inserted'
              WHEN (i.open, i.high, i.low, i.close, i.volume)
                   IS DISTINCT FROM (s.open, s.high, s.low, s.close, s.volume) THEN 'updated'
              ELSE 'confirmed' END AS action
  FROM landed_bars i LEFT JOIN tracked_bars s ON s.symbol = i.symbol AND s.date = i.date
  WHERE s.symbol IS NULL OR i.fetched_at > s.fetched_at)
SELECT * FROM taken
UNION ALL
SELECT * EXCLUDE (fetch_id), 'kept' FROM tracked_bars ANTI JOIN taken USING (symbol, date)
