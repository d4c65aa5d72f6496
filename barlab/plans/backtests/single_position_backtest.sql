-- uses: backtest_trades
WITH RECURSIVE taken AS (
  SELECT symbol, 1::BIGINT AS trade_number, entry_date, exit_date, outcome, trade_return,
         1 + coalesce(trade_return, 0) AS equity
  FROM backtest_trades
  QUALIFY entry_date = min(entry_date) OVER (PARTITION BY symbol)
  UNION ALL
  SELECT t.symbol, trade_number + 1, t.entry_date, t.exit_date, t.outcome, t.trade_return,
         equity * (1 + coalesce(t.trade_return, 0))
  FROM taken JOIN backtest_trades t ON t.symbol = taken.symbol AND t.entry_date >= taken.exit_date
  QUALIFY t.entry_date = min(t.entry_date) OVER (PARTITION BY t.symbol))
SELECT * FROM taken
