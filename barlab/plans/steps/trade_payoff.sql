-- uses: backtest_summary
SELECT symbol, avg_win, avg_loss, profit_factor FROM backtest_summary
