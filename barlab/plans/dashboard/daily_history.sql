-- uses: analyze_bars filled_returns
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY date DESC) AS position,
       a.*, pct_return
FROM (SELECT DISTINCT * FROM history_requests)
JOIN analyze_bars a USING (symbol)
JOIN filled_returns USING (symbol, date)
WHERE coalesce(timeframe, 'daily') = 'daily'
  AND date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
