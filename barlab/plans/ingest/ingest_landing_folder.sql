-- uses: typed_entries latest_responses
SELECT symbol, date, open, high, low, close, volume
FROM typed_entries
WHERE date IS NOT NULL AND fetch_id IN (SELECT fetch_id FROM latest_responses)
