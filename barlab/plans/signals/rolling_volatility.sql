-- uses: filled_returns
SELECT symbol, date, 100 * stddev_samp(pct_return) OVER (w ROWS 20 PRECEDING) AS volatility_21,
       100 * stddev_samp(pct_return) OVER (w ROWS 79 PRECEDING) AS volatility_80
FROM filled_returns
WINDOW w AS (PARTITION BY symbol ORDER BY date)
