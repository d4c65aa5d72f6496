-- uses: clean_bars
SELECT count(*) AS total_records FROM clean_bars
