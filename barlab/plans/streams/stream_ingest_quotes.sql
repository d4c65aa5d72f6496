-- uses: landed_bars
SELECT * FROM landed_bars
