-- uses: analyze_bars
SELECT symbol, date, target, stop_loss FROM analyze_bars
