-- uses: backtest_trades
SELECT symbol, exit_date, outcome, trade_return
FROM backtest_trades
QUALIFY entry_date = max(entry_date) OVER (PARTITION BY symbol, exit_date)
