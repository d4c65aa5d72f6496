-- uses: split_adjusted_bars
WITH months AS (
  SELECT symbol, last_day(date) AS month_end, arg_max(close, date) AS close
  FROM split_adjusted_bars WHERE close > 0 GROUP BY ALL
), ranked AS (
  SELECT m.month_end, m.close / past.close - 1 AS momentum, ahead.close / m.close - 1 AS onward,
         10 * (row_number() OVER (w ORDER BY round(momentum, 9), m.symbol) - 1)
           // count(*) OVER w + 1 AS tenth
  FROM months m
  JOIN months past
    ON past.symbol = m.symbol AND past.month_end = last_day(m.month_end - INTERVAL 6 MONTH)
  LEFT JOIN months ahead
    ON ahead.symbol = m.symbol AND ahead.month_end = last_day(m.month_end + 1)
  WINDOW w AS (PARTITION BY m.month_end))
SELECT month_end, tenth::INTEGER AS decile, count(*) AS symbols, avg(momentum) AS avg_momentum,
       count(onward) AS next_symbols, avg(onward) AS next_return
FROM ranked
GROUP BY ALL
