-- uses: backtest_summary
SELECT symbol, total_return, avg_return_per_trade FROM backtest_summary
