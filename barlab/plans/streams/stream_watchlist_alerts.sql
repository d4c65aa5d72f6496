-- uses: analyze_bars
SELECT DISTINCT watchlist_id, symbol, date, close, target, stop_loss
FROM watchlists JOIN analyze_bars USING (symbol)
WHERE signal = 'Buy' AND (added_at IS NULL OR added_at <= date + INTERVAL 15 DAY)
