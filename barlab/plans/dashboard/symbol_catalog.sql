-- uses: clean_bars
SELECT symbol, min(date) AS min_date, max(date) AS max_date, count(*) AS bars
FROM clean_bars
GROUP BY symbol
