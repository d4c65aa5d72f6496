-- uses: analyze_bars
SELECT symbol, date, signal FROM analyze_bars
