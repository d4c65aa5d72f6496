-- uses: clean_bars
SELECT row_number() OVER (ORDER BY symbol, date) AS position, * FROM clean_bars
