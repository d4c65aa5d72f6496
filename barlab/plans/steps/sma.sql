-- uses: analyze_bars
SELECT symbol, date, sma_21, sma_80 FROM analyze_bars
