-- uses: clean_bars
SELECT symbol, date, close, volume, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close,
       close / nullif(prev_close, 0) - 1 AS daily_return
FROM clean_bars
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY lead(date) OVER w IS NULL
