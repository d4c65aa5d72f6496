-- uses: split_adjusted_bars
SELECT symbol, date, prev_date, close / prev AS ratio,
       CASE WHEN upcoming IS NOT NULL
            THEN greatest(upcoming, prev) / least(upcoming, prev) - 1.4 <= 1e-9 END AS reverted
FROM (
  SELECT *, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev, lead(close) OVER w AS upcoming
  FROM split_adjusted_bars WHERE close > 0
  WINDOW w AS (PARTITION BY symbol ORDER BY date))
WHERE greatest(close, prev) / least(close, prev) - 1.4 > 1e-9
