-- uses: backtest_trades clean_bars
SELECT symbol, entry_date, exit_date, outcome, trade_return,
       coalesce(open > 0 AND (open - target > 1e-9 OR stop_loss - open > 1e-9), false) AS gapped,
       if(gapped, open, exit_price) AS fill_price,
       (fill_price - entry_price) / nullif(entry_price, 0) AS fill_return
FROM backtest_trades JOIN clean_bars USING (symbol)
WHERE date = exit_date AND outcome <> 0
