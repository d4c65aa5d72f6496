-- uses: analyze_bars
SELECT symbol, date, close, target, stop_loss
FROM analyze_bars
WHERE signal = 'Buy' AND date >= TIMESTAMP '2024-12-31 18:00:00' - INTERVAL 15 DAY
