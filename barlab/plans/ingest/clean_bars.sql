-- uses: tracked_bars
SELECT symbol, date, open, high, low, close, volume FROM tracked_bars
