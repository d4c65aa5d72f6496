-- uses: clean_bars
SELECT * FROM clean_bars ORDER BY date DESC, symbol
