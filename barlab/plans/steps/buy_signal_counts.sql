-- uses: symbol_performance
SELECT symbol, buy_count FROM symbol_performance WHERE buy_count > 0
