-- uses: analyze_bars
WITH moves AS (
  SELECT symbol, industry, date, daily_return AS r
  FROM analyze_bars JOIN tickers USING (symbol) WHERE daily_return IS NOT NULL)
SELECT a.symbol, year(date)::INTEGER AS year, b.symbol AS peer, count(*) AS n,
       corr(a.r, b.r) AS correlation
FROM moves a JOIN moves b USING (industry, date)
WHERE a.symbol <> b.symbol
GROUP BY ALL
HAVING n >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
