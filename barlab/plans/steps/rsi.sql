-- uses: analyze_bars
SELECT symbol, date, rsi FROM analyze_bars
