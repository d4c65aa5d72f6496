-- uses: typed_entries
SELECT symbol, date, open, high, low, close, volume, fetch_id, fetched_at
FROM typed_entries
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
