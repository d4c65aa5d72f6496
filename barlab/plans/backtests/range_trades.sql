-- The trades of each row of `runs`, which the including statement defines.
SELECT id, entry_date, exit_date,
       CASE exit_date WHEN target_date THEN 1 WHEN stop_date THEN -1 ELSE 0 END AS outcome,
       (CASE outcome WHEN 1 THEN goal WHEN -1 THEN floor ELSE last_close END - price)
         / nullif(price, 0) AS trade_return
FROM (
  SELECT id, entry_date, price, goal, floor, arg_max_null(close, date) AS last_close,
         min(date) FILTER (high >= goal - 1e-9) AS target_date,
         min(date) FILTER (low <= floor + 1e-9) AS stop_date,
         least(target_date, stop_date, max(date)) AS exit_date
  FROM (
    SELECT id, symbol, end_date, date AS entry_date, close AS price,
           close + target_mult * atr AS goal, close - stop_mult * atr AS floor
    FROM runs JOIN analyze_bars USING (symbol)
    WHERE signal = 'Buy' AND date BETWEEN start_date AND end_date)
  JOIN analyze_bars USING (symbol)
  WHERE date > entry_date AND date <= end_date
  GROUP BY id, entry_date, price, goal, floor)
