-- uses: split_adjusted_bars
WITH falls AS (
  SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak,
         close / peak - 1 AS fall
  FROM split_adjusted_bars WHERE close > 0
), troughs AS (
  SELECT symbol, worst, min(date) AS trough_date, arg_min(peak, date) AS top
  FROM (SELECT *, min(fall) OVER (PARTITION BY symbol) AS worst FROM falls)
  WHERE worst < -1e-9 AND fall <= worst + 1e-9
  GROUP BY ALL)
SELECT symbol, coalesce(worst, 0) AS drawdown,
       max(date) FILTER (date < trough_date AND abs(close - top) <= 1e-9) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= top - 1e-9) AS recovery_date
FROM falls LEFT JOIN troughs USING (symbol)
GROUP BY ALL
