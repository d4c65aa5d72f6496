-- uses: response_entries
SELECT fetch_id, symbol, entry_number, date_text FROM response_entries
