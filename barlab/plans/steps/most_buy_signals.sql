-- uses: buy_signal_counts
SELECT * FROM buy_signal_counts ORDER BY buy_count DESC, symbol LIMIT 1
