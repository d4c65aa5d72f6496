-- uses: overview_figures
SELECT avg_volatility_pct, max_volatility_pct FROM overview_figures
