-- uses: upsert_bars
WITH clean_bars AS (SELECT * FROM upsert_bars),
-- repeats: indicator_inputs analyze_bars trade_entries first_touch_exit,
-- repeats: backtest_trades backtest_ledger backtest_summary
SELECT symbol, date, company_name, sector, close, target, stop_loss,
       total_trades, win_rate, total_return
FROM analyze_bars JOIN backtest_summary USING (symbol) LEFT JOIN tickers USING (symbol)
WHERE signal = 'Buy' AND date >= TIMESTAMP '2025-01-10 23:00:00' - INTERVAL 15 DAY
