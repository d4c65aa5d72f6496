SELECT symbol, count(*) AS estimated_rows, (SELECT count(*) FROM raw_bars) AS total_rows
FROM raw_bars
GROUP BY symbol
HAVING count(*) * 1000 >= (SELECT count(*) FROM raw_bars)
