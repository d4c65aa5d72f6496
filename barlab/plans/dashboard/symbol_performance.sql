-- uses: analyze_bars filled_returns
SELECT symbol, 100 * coalesce(sum(pct_return), 0) AS cumulative_return_pct,
       100 * stddev_samp(pct_return) AS volatility_pct,
       count(*) FILTER (signal = 'Buy') AS buy_count
FROM analyze_bars JOIN filled_returns USING (symbol, date)
GROUP BY symbol
