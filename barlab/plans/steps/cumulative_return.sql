-- uses: symbol_performance
SELECT symbol, cumulative_return_pct FROM symbol_performance
