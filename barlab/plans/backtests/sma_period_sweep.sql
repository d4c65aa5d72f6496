-- uses: analyze_bars indicator_inputs
WITH pairs AS (
  SELECT *, unnest([80, 120, 200]) AS long_period FROM (SELECT unnest([10, 21, 50]) AS short_period)
), variants AS MATERIALIZED (
  SELECT *, avg(close) OVER (w ROWS short_period - 1 PRECEDING) AS fast,
         avg(close) OVER (w ROWS long_period - 1 PRECEDING) AS slow,
         fast - slow > 1e-9 AND close - fast > 1e-9 AND volume_above AND close_rising
           AND 70 - rsi > 1e-9 AS buy
  FROM (SELECT *, unnest((SELECT list(pairs) FROM pairs), recursive := true) FROM analyze_bars)
  JOIN indicator_inputs USING (symbol, date)
  WINDOW w AS (PARTITION BY symbol, short_period, long_period ORDER BY date)
), trade_entries AS (
  SELECT DISTINCT symbol, date AS entry_date, close AS entry_price,
         close + 10 * atr AS target, close - 5 * atr AS stop_loss
  FROM variants WHERE buy),
-- repeats: first_touch_exit backtest_trades
SELECT short_period, long_period, count(*) FILTER (buy) AS buy_bars,
       count(*) FILTER (slow - fast > 1e-9) AS sell_bars,
       count(*) FILTER (outcome = 1) AS win_trades, count(*) FILTER (outcome = -1) AS loss_trades,
       count(*) FILTER (outcome = 0) AS open_trades, avg(trade_return) AS avg_return
FROM pairs
LEFT JOIN variants v USING (short_period, long_period)
LEFT JOIN backtest_trades t ON t.symbol = v.symbol AND entry_date = if(buy, date, NULL)
GROUP BY short_period, long_period
