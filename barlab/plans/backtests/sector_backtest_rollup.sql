-- uses: backtest_trades
SELECT level, sector, entry_year, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (outcome = 1) AS win_trades, count(*) FILTER (outcome = -1) AS loss_trades,
       count(*) FILTER (outcome = 0) AS open_trades,
       coalesce(100 * win_trades / nullif(win_trades + loss_trades, 0), 0) AS win_rate,
       avg(trade_return) AS avg_return, avg(bars_held) AS avg_bars_held
FROM (
  SELECT t.*, unnest(['sector_year', 'sector', 'total']) AS level,
         unnest([coalesce(sector, 'Unknown'), coalesce(sector, 'Unknown'), 'All']) AS sector,
         unnest([year(entry_date), 0, 0])::INTEGER AS entry_year
  FROM backtest_trades t LEFT JOIN tickers USING (symbol))
GROUP BY level, sector, entry_year
