-- uses: clean_bars
WITH RECURSIVE walks AS (
  SELECT DISTINCT symbol, symbol AS reached, [symbol] AS path FROM clean_bars
  UNION ALL
  SELECT w.symbol, successor_symbol, list_append(path, successor_symbol)
  FROM walks w JOIN tickers t ON t.symbol = reached
  WHERE successor_symbol IS NOT NULL AND NOT list_contains(path, successor_symbol)
), ends AS (
  SELECT * FROM walks
  WHERE reached NOT IN (SELECT symbol FROM tickers WHERE successor_symbol IS NOT NULL))
SELECT coalesce(reached, symbol) AS current_symbol, date, symbol AS source_symbol,
       coalesce(len(path) - 1, 0)::INTEGER AS hops, close, volume
FROM clean_bars LEFT JOIN ends USING (symbol)
QUALIFY row_number() OVER (PARTITION BY current_symbol, date ORDER BY hops, symbol) = 1
