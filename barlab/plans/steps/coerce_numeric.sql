-- uses: typed_rows
SELECT fetch_id, date_text, open, high, low, close FROM typed_rows
