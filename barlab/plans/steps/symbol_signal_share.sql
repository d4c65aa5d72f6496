-- uses: analyze_bars
SELECT symbol, signal, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share_pct
FROM analyze_bars
GROUP BY symbol, signal
