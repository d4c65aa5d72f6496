-- uses: analyze_bars
SELECT signal, horizon, count(*) AS n, avg(later / close - 1) AS mean_return,
       median(later / close - 1) AS median_return,
       100 * count(*) FILTER (later > close) / count(*) AS up_pct,
       100 * count(*) FILTER (later < close) / count(*) AS down_pct
FROM (
  SELECT *, lead(close, horizon) OVER (PARTITION BY symbol, horizon ORDER BY date) AS later
  FROM (SELECT symbol, date, signal, close, unnest([1, 5, 21]) AS horizon FROM analyze_bars))
WHERE close > 0 AND later > 0
GROUP BY signal, horizon
