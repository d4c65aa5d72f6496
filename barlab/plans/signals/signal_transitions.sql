-- uses: analyze_bars
SELECT symbol, from_signal, to_signal, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, from_signal) AS probability
FROM (
  SELECT symbol, signal AS from_signal,
         lead(signal) OVER (PARTITION BY symbol ORDER BY date) AS to_signal
  FROM analyze_bars)
WHERE to_signal IS NOT NULL
GROUP BY symbol, from_signal, to_signal
