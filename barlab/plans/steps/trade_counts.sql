-- uses: backtest_summary
SELECT symbol, total_trades, win_trades, loss_trades, open_trades, win_rate FROM backtest_summary
