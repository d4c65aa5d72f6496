-- uses: trade_entries clean_bars
SELECT x.*, high, low, close
FROM (
  SELECT e.*, coalesce(min(date) FILTER (high >= target - 1e-9 OR low <= stop_loss + 1e-9),
                       max(date)) AS exit_date
  FROM trade_entries e JOIN clean_bars b ON b.symbol = e.symbol AND date > entry_date
  GROUP BY ALL) x
JOIN clean_bars b ON b.symbol = x.symbol AND date = exit_date
