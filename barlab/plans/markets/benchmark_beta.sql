-- uses: analyze_bars
SELECT symbol, year(date)::INTEGER AS year, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (SELECT symbol, date, daily_return AS y FROM analyze_bars)
JOIN (SELECT date, daily_return AS x FROM analyze_bars WHERE symbol = 'MKTIDX') USING (date)
WHERE x + y IS NOT NULL
GROUP BY symbol, year
HAVING n >= 60
