-- uses: analyze_bars signal_runs
SELECT a.symbol, sector, a.date, close, a.signal, rsi, atr,
       (SELECT count(*) FROM signal_runs s WHERE s.symbol = a.symbol AND s.run_id = r.run_id)
         AS signal_bars,
       (SELECT max(date) FROM analyze_bars b WHERE b.symbol = a.symbol AND b.signal = 'Buy')
         AS last_buy_date,
       (SELECT max(high) FROM analyze_bars b WHERE b.symbol = a.symbol AND b.date > a.date - 365)
         AS year_high,
       (SELECT min(low) FROM analyze_bars b WHERE b.symbol = a.symbol AND b.date > a.date - 365)
         AS year_low
FROM (SELECT * FROM analyze_bars QUALIFY date = max(date) OVER (PARTITION BY symbol)) a
JOIN signal_runs r USING (symbol, date)
LEFT JOIN tickers USING (symbol)
