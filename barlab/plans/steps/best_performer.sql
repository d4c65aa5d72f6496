-- uses: cumulative_return
SELECT * FROM cumulative_return ORDER BY round(cumulative_return_pct, 6) DESC, symbol LIMIT 1
