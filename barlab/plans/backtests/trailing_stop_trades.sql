-- uses: trade_entries analyze_bars
WITH paths AS (
  SELECT e.symbol, entry_date, entry_price, a.atr, b.date, b.close,
         max(b.close) OVER (PARTITION BY e.symbol, entry_date ORDER BY b.date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 * a.atr AS stop,
         coalesce(b.low <= stop + 1e-9, false) AS stopped
  FROM trade_entries e
  JOIN analyze_bars a ON a.symbol = e.symbol AND a.date = entry_date
  JOIN analyze_bars b ON b.symbol = e.symbol AND b.date >= entry_date)
SELECT symbol, entry_date, entry_price, atr, date AS exit_date,
       if(stopped, stop, close) AS exit_price, stopped,
       (exit_price - entry_price) / nullif(entry_price, 0) AS trade_return
FROM paths
WINDOW trade AS (PARTITION BY symbol, entry_date)
QUALIFY date = coalesce(min(date) FILTER (stopped) OVER trade, max(date) OVER trade)
