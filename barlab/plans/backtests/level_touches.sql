-- When each entry first reaches each level, and the return there.
-- uses: analyze_bars trade_entries
WITH levels AS (
  SELECT e.symbol, entry_date, entry_price, tenths, entry_price + tenths / 10 * atr AS level
  FROM (SELECT *, unnest(range(10, 101) || range(-50, -4))::INTEGER AS tenths FROM trade_entries) e
  JOIN analyze_bars a ON a.symbol = e.symbol AND date = entry_date)
SELECT symbol, entry_date, entry_price, tenths,
       (level - entry_price) / nullif(entry_price, 0) AS level_return,
       coalesce(min(date) FILTER (if(tenths > 0, high >= level - 1e-9, low <= level + 1e-9)),
                DATE 'infinity') AS touched
FROM levels JOIN analyze_bars USING (symbol)
WHERE date > entry_date
GROUP BY ALL
