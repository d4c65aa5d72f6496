-- uses: typed_rows
SELECT fetch_id, date_text, date FROM typed_rows
