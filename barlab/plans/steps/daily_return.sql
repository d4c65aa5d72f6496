-- uses: analyze_bars
SELECT symbol, date, daily_return FROM analyze_bars
