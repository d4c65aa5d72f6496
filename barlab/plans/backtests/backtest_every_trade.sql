-- uses: backtest_trades symbol_catalog
WITH results AS (
  SELECT symbol AS id, outcome, trade_return, exit_date
  FROM symbol_catalog LEFT JOIN backtest_trades USING (symbol)),
-- repeats: result_metrics
SELECT * RENAME (id AS symbol),
       (SELECT count(exit_date) - count(DISTINCT exit_date) FROM results r WHERE r.id = m.id)
         AS hidden_trades
FROM result_metrics m
