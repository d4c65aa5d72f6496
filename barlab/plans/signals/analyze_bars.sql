-- uses: clean_bars indicator_inputs
WITH averaged AS (
  SELECT *, avg(close) OVER (w ROWS 20 PRECEDING) AS sma_21,
         avg(close) OVER (w ROWS 79 PRECEDING) AS sma_80,
         close / nullif(lag(close) OVER w, 0) - 1 AS daily_return,
         avg(true_range) OVER (w ROWS 13 PRECEDING) AS atr,
         100 - 100 / (1 + avg(gain) OVER (w ROWS 13 PRECEDING)
                          / nullif(avg(loss) OVER (w ROWS 13 PRECEDING), 0)) AS rsi
  FROM clean_bars JOIN indicator_inputs USING (symbol, date)
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
), classified AS (
  SELECT *, CASE WHEN sma_21 - sma_80 > 1e-9 AND close - sma_21 > 1e-9 AND volume_above
                  AND close_rising AND 70 - rsi > 1e-9 THEN 'Buy'
                 WHEN sma_80 - sma_21 > 1e-9 THEN 'Sell' ELSE 'Hold' END AS signal
  FROM averaged)
SELECT date, symbol, low, high, open, close, sma_21, sma_80, signal, daily_return, atr, rsi,
       close + 2 * atr AS target, close - 1.5 * atr AS stop_loss,
       CASE WHEN signal = 'Sell' AND lag(signal) OVER (PARTITION BY symbol ORDER BY date) = 'Buy'
            THEN daily_return END AS setup_return
FROM classified
