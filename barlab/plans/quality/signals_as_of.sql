-- uses: analyze_bars
WITH early_rows AS (SELECT * FROM typed_rows WHERE fetched_at < TIMESTAMP '2024-07-01 00:00:00'),
earlier AS (
  WITH typed_rows AS (SELECT * FROM early_rows),
  -- repeats: tracked_bars clean_bars indicator_inputs analyze_bars
  SELECT * FROM analyze_bars)
SELECT symbol, date, e.close AS close_then, e.signal AS signal_then,
       n.close AS close_now, n.signal AS signal_now, e.signal <> n.signal AS restated
FROM earlier e JOIN analyze_bars n USING (symbol, date)
