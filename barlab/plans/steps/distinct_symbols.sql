-- uses: clean_bars
SELECT DISTINCT symbol FROM clean_bars
