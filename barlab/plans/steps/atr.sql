-- uses: analyze_bars
SELECT symbol, date, atr FROM analyze_bars
