SELECT * FROM quote_payloads
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1
