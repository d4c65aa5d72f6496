-- uses: clean_bars
SELECT *, filled_close / nullif(lag(filled_close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1
          AS pct_return
FROM (
  SELECT symbol, date, close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS filled_close
  FROM clean_bars)
