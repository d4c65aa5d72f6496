-- uses: analyze_bars backtest_trades
SELECT a.symbol, date, signal, close, coalesce(opened.entry_price, 0) AS entry_price,
       coalesce(ended.outcome, 0) AS outcome,
       if(ended.symbol IS NULL, 0, ended.trade_return) AS trade_return
FROM analyze_bars a
LEFT JOIN backtest_trades opened ON opened.symbol = a.symbol AND opened.entry_date = date
LEFT JOIN (SELECT * FROM backtest_trades
           QUALIFY entry_date = max(entry_date) OVER (PARTITION BY symbol, exit_date)) ended
  ON ended.symbol = a.symbol AND ended.exit_date = date
