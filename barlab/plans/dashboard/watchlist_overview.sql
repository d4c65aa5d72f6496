-- uses: symbol_performance symbol_catalog
SELECT watchlist_id, count(*) AS symbols, count(*) - count(bars) AS missing_symbols,
       coalesce(sum(bars), 0)::BIGINT AS total_records,
       first(symbol ORDER BY ranked DESC, symbol) FILTER (bars > 0) AS best_symbol,
       first(cumulative_return_pct ORDER BY ranked DESC NULLS LAST, symbol) AS best_return_pct,
       first(symbol ORDER BY ranked, symbol) FILTER (bars > 0) AS worst_symbol,
       first(cumulative_return_pct ORDER BY ranked NULLS LAST, symbol) AS worst_return_pct,
       avg(volatility_pct) AS avg_volatility_pct,
       first(symbol ORDER BY buy_count DESC, symbol) FILTER (buy_count > 0) AS most_buys_symbol,
       nullif(max(buy_count), 0) AS most_buys
FROM (SELECT DISTINCT watchlist_id, symbol FROM watchlists)
LEFT JOIN (SELECT *, round(cumulative_return_pct, 6) AS ranked FROM symbol_performance)
  USING (symbol)
LEFT JOIN symbol_catalog USING (symbol)
GROUP BY watchlist_id
