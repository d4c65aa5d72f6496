-- uses: response_entries
SELECT fetch_id, date_text, open_text, high_text, low_text, close_text, volume_text
FROM response_entries
