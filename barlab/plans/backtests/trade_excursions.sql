-- uses: backtest_trades clean_bars
SELECT symbol, entry_date, exit_date, outcome,
       max(high) / nullif(entry_price, 0) - 1 AS best_return,
       first(date ORDER BY high DESC, date) FILTER (high IS NOT NULL) AS best_date,
       min(low) / nullif(entry_price, 0) - 1 AS worst_return,
       first(date ORDER BY low, date) FILTER (low IS NOT NULL) AS worst_date
FROM backtest_trades JOIN clean_bars USING (symbol)
WHERE date > entry_date AND date <= exit_date
GROUP BY symbol, entry_date, exit_date, outcome, entry_price
