-- uses: backtest_trades
SELECT symbol, entry_date, outcome, exit_price, trade_return FROM backtest_trades
