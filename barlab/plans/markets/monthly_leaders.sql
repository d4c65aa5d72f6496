-- uses: filled_returns
SELECT month_end, side,
       (row_number() OVER (PARTITION BY month_end, side
          ORDER BY if(side = 'best', -1, 1) * round(return_pct, 6), symbol))::INTEGER AS position,
       symbol, return_pct
FROM (
  SELECT symbol, last_day(date) AS month_end, 100 * sum(pct_return) AS return_pct,
         unnest(['best', 'worst']) AS side
  FROM filled_returns WHERE pct_return IS NOT NULL GROUP BY symbol, month_end)
QUALIFY position <= 10
