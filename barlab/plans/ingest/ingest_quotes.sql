-- uses: landed_bars
SELECT symbol, date, open, high, low, close, volume FROM landed_bars
