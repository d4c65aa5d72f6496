-- The market overview without the table's size, which depends on the writer.
-- uses: symbol_performance symbol_catalog
SELECT coalesce(sum(bars), 0)::BIGINT AS total_records,
       first(symbol ORDER BY ranked DESC, symbol) AS best_symbol,
       first(cumulative_return_pct ORDER BY ranked DESC, symbol) AS best_return_pct,
       first(symbol ORDER BY ranked, symbol) AS worst_symbol,
       first(cumulative_return_pct ORDER BY ranked, symbol) AS worst_return_pct,
       avg(volatility_pct) AS avg_volatility_pct, max(volatility_pct) AS max_volatility_pct,
       first(symbol ORDER BY buy_count DESC, symbol) FILTER (buy_count > 0) AS most_buys_symbol,
       nullif(max(buy_count), 0) AS most_buys
FROM (SELECT *, round(cumulative_return_pct, 6) AS ranked FROM symbol_performance)
JOIN symbol_catalog USING (symbol)
