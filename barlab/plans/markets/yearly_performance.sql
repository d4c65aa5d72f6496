-- uses: split_adjusted_bars
WITH years AS (
  SELECT symbol, year(date)::INTEGER AS year, count(*) AS bars, arg_min(prev, date) AS start_close,
         arg_max(close, date) AS end_close, 100 * (end_close / start_close - 1) AS return_pct
  FROM (SELECT *, lag(close, 1, close) OVER (PARTITION BY symbol ORDER BY date) AS prev
        FROM split_adjusted_bars WHERE close > 0)
  GROUP BY symbol, year)
SELECT *, max(return_pct) FILTER (symbol = 'MKTIDX') OVER (PARTITION BY year) AS benchmark_pct
FROM years
