-- uses: analyze_bars
WITH runs AS (
  SELECT symbol AS id, symbol, min(date) AS start_date, max(date) AS end_date,
         2 AS target_mult, 1.5 AS stop_mult
  FROM analyze_bars GROUP BY symbol),
-- repeats: range_trades
SELECT symbol, date AS entry_date, close AS entry_price, target, stop_loss,
       CASE outcome WHEN 1 THEN 'target' WHEN -1 THEN 'stop' ELSE 'open' END AS status,
       exit_date, trade_return
FROM analyze_bars LEFT JOIN range_trades t ON id = symbol AND t.entry_date = date AND outcome <> 0
WHERE signal = 'Buy'
