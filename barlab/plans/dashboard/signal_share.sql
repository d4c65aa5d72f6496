-- uses: analyze_bars
SELECT request_id, symbol, signal, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY request_id) AS share_pct
FROM (SELECT DISTINCT * FROM backtest_requests) JOIN analyze_bars USING (symbol)
WHERE date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
GROUP BY request_id, symbol, signal
