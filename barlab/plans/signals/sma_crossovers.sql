-- uses: analyze_bars
WITH sided AS (
  SELECT symbol, date, if(sma_21 > sma_80, 'up', 'down') AS direction, close
  FROM analyze_bars WHERE abs(sma_21 - sma_80) > 1e-9
), crossings AS (
  SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_cross_date
  FROM (SELECT * FROM sided
        QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)))
SELECT c.*, count(*) AS trend_bars
FROM crossings c
JOIN analyze_bars b ON b.symbol = c.symbol AND b.date >= c.date
                   AND b.date < coalesce(next_cross_date, DATE 'infinity')
GROUP BY ALL
