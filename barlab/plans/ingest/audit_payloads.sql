-- uses: decoded_responses typed_entries
SELECT r.fetch_id, r.symbol, status, count(date_text) AS entries,
       count(date_text) FILTER (date IS NULL) AS bad_dates,
       count(date) FILTER (open + high + low + close + volume IS NULL) AS incomplete_bars,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT fetch_id, symbol, status FROM decoded_responses) r
LEFT JOIN typed_entries USING (fetch_id)
GROUP BY ALL
