-- uses: analyze_bars
SELECT symbol, date, signal, setup_return FROM analyze_bars
