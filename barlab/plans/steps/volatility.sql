-- uses: symbol_performance
SELECT symbol, volatility_pct FROM symbol_performance
